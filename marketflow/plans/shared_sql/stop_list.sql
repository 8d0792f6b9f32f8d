-- Each listed product with the first file that listed it.
WITH entries AS (
    SELECT file_no, written_at, unnest(json_extract(try_cast(content AS JSON), '$.product_id[*]')) AS entry
    FROM stop_list_files
)
SELECT entry ->> '$' AS product_id, written_at AS blocked_at, file_no AS first_file_no
FROM entries
WHERE json_type(entry) = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY written_at, file_no) = 1
