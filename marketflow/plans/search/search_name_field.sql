-- uses: catalog_scores
WITH best AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(name_score, 6) DESC, entry_no)::INTEGER AS rank
    FROM catalog_scores
    WHERE name_score IS NOT NULL
    QUALIFY rank <= 10
)
SELECT request_id, rank, entry_no, name, name_score AS score
FROM best JOIN catalog_entries USING (entry_no)
