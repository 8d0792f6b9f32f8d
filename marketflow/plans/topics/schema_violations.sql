-- uses: violations
SELECT topic, partition_no, offset_no, path, expected, found
FROM violations JOIN frames USING (doc_id)
