-- uses: catalog_postings
SELECT field, term, entry_no, tf::INTEGER AS tf, dl::INTEGER AS dl FROM catalog_postings
