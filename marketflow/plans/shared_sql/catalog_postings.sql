-- The postings of the moderated catalogue, with everything that BM25 needs.
-- uses: catalog_tokens
SELECT field, term, entry_no, count(*) AS tf,
    sum(count(*)) OVER (PARTITION BY field, entry_no) AS dl,
    count(*) OVER (PARTITION BY field, term) AS df,
    count(DISTINCT entry_no) OVER (PARTITION BY field) AS doc_count,
    sum(count(*)) OVER (PARTITION BY field) / doc_count AS avgdl,
    ln(1 + (doc_count - df + 0.5::DOUBLE) / (df + 0.5::DOUBLE)) AS idf
FROM catalog_tokens
WHERE NOT blocked
GROUP BY field, term, entry_no
