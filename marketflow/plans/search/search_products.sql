-- uses: catalog_scores
WITH best AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(best_score, 6) DESC, entry_no)::INTEGER AS rank
    FROM catalog_scores
    QUALIFY rank <= 10
)
SELECT request_id, rank, entry_no, product_id, best_score AS score, concat(category, ' -> ', name) AS display
FROM best JOIN catalog_entries USING (entry_no)
