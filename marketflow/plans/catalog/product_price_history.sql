-- uses: item_records
WITH compared AS (
    SELECT *, row_number() OVER in_order AS record_no,
        lag({'amount': amount, 'currency': currency}) OVER in_order
            IS DISTINCT FROM {'amount': amount, 'currency': currency} AS changed
    FROM item_records
    WINDOW in_order AS (PARTITION BY product_id ORDER BY record_ts, partition_no, offset_no)
), numbered AS (
    SELECT *, sum(changed::INTEGER) OVER (PARTITION BY product_id ORDER BY record_no)::INTEGER AS version FROM compared
)
SELECT product_id, version, amount, currency, min(record_ts) AS valid_from,
    lead(min(record_ts)) OVER (PARTITION BY product_id ORDER BY version) AS valid_to, count(*) AS records
FROM numbered
GROUP BY product_id, version, amount, currency
