-- uses: catalog_postings
SELECT DISTINCT field, term, df, doc_count, avgdl, idf FROM catalog_postings
