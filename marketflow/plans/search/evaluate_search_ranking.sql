-- uses: catalog_postings, search_requests, order_lines
WITH purchases AS (
    SELECT DISTINCT request_id, make_timestamp(epoch_us(requested_at))::DATE AS day, product_id
    FROM search_requests JOIN order_lines ON user_id = customer_id
    WHERE product_id IS NOT NULL AND epoch_us(sent_at) - epoch_us(requested_at) BETWEEN 1 AND 3600000000
), trials AS (
    SELECT DISTINCT request_id, day, unnest([1, 3]) AS name_boost FROM purchases
), by_field AS (
    SELECT request_id, entry_no, field, sum(idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS points
    FROM (SELECT request_id, unnest(terms) AS term FROM search_requests) JOIN catalog_postings USING (term)
    GROUP BY ALL
), hits AS (
    SELECT request_id, name_boost, entry_no, max(points * CASE field WHEN 'name' THEN name_boost ELSE 1 END) AS score,
        row_number() OVER (PARTITION BY request_id, name_boost ORDER BY round(score, 6) DESC, entry_no) AS rank
    FROM by_field JOIN trials USING (request_id)
    GROUP BY request_id, name_boost, entry_no
    QUALIFY rank <= 10
), first_bought AS (
    SELECT request_id, name_boost, min(rank) AS rank
    FROM hits JOIN catalog_entries USING (entry_no) JOIN purchases USING (request_id, product_id)
    GROUP BY ALL
)
SELECT name_boost, day, count(*) AS judged, count(rank) AS found, avg(coalesce(1 / rank, 0)) AS mrr
FROM trials LEFT JOIN first_bought USING (request_id, name_boost)
GROUP BY ALL
