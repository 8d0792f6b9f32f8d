-- The records of the framed topics with their status.
-- uses: frames, violations
SELECT *,
    coalesce(defect, CASE WHEN doc_id IN (SELECT doc_id FROM violations) THEN 'schema_violation' END, 'valid') AS status
FROM frames
