-- uses: order_records
WITH lines AS (
    SELECT customer_id, len(items) AS weight, unnest(items).product_id AS id FROM order_records
), offers AS (
    SELECT customer_id, CASE WHEN regexp_full_match(id, ' *[+-]?\d+ *') THEN try_cast(id AS INTEGER) END AS product_id
    FROM lines
    GROUP BY customer_id, product_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(weight) DESC, product_id NULLS FIRST) <= 3
)
SELECT request_id, customer_id AS user_id, product_id
FROM api_requests JOIN offers ON lower(api_requests.user_id) = lower(customer_id)
WHERE command = 'recommend'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY customer_id, product_id NULLS FIRST) <= 10
