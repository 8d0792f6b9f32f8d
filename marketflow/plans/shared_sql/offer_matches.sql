-- The ten stored offers whose user id best matches that of each offer request.
-- uses: offer_records
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(lower(user_id), '[\p{L}\p{N}]+(?:\.\p{N}+)*')) AS term FROM offer_records
), postings AS (
    SELECT term, doc_id, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS dl,
        count(*) OVER (PARTITION BY term) AS df, count(DISTINCT doc_id) OVER () AS doc_count,
        sum(count(*)) OVER () / doc_count AS avgdl, ln(1 + (doc_count - df + 0.5::DOUBLE) / (df + 0.5::DOUBLE)) AS idf
    FROM words
    GROUP BY term, doc_id
), asked AS (
    SELECT request_id, unnest(regexp_extract_all(lower(user_id), '[\p{L}\p{N}]+(?:\.\p{N}+)*')) AS term
    FROM api_requests
    WHERE command = 'recommend'
), scores AS (
    SELECT request_id, doc_id, sum(idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
    FROM asked JOIN postings USING (term)
    GROUP BY ALL
)
SELECT request_id, (row_number() OVER best_first)::INTEGER AS rank, doc_id, user_id, product_id, score
FROM scores JOIN offer_records USING (doc_id)
WINDOW best_first AS (PARTITION BY request_id ORDER BY round(score, 6) DESC, record_ts, partition_no, offset_no)
QUALIFY rank <= 10
