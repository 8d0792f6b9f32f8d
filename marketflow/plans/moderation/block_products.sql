-- uses: stop_list
SELECT product_id, blocked_at, first_file_no FROM stop_list
