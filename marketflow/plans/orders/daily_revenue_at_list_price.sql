-- uses: dated_orders
WITH sold AS (
    SELECT sent_at, unnest(items).product_id AS product_id
    FROM (SELECT DISTINCT * FROM dated_orders WHERE state = 'Completed' AND sent_at IS NOT NULL)
), updates AS (
    SELECT product_id, entry_no, price.amount AS amount, price.currency AS currency,
        make_timestamp(epoch_us(try_cast(
            updated_at || CASE WHEN regexp_matches(updated_at, '(Z|[+-]\d\d:\d\d)$') THEN '' ELSE 'Z' END
            AS TIMESTAMPTZ))) AS valid_from
    FROM catalog_entries
    WHERE regexp_full_match(updated_at, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
), prices AS (
    SELECT * FROM updates
    WHERE amount IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY entry_no DESC) = 1
)
SELECT sent_at::DATE AS day, amount IS NOT NULL AS priced, currency, count(*) AS units, sum(amount) AS revenue
FROM sold ASOF LEFT JOIN prices ON sold.product_id = prices.product_id AND sent_at >= valid_from
GROUP BY ALL
