-- Recomputes all offers from scratch after every month.
-- uses: order_lines
WITH lines AS (
    SELECT customer_id AS user_id, product_no AS product_id, weight, date_trunc('month', sent_at)::DATE AS bought_in
    FROM order_lines
    WHERE sent_at IS NOT NULL
), standings AS (
    SELECT month, user_id, product_id, sum(weight)::BIGINT AS product_cnt,
        row_number() OVER (PARTITION BY month, user_id ORDER BY sum(weight) DESC, product_id NULLS FIRST) <= 3 AS offered
    FROM lines JOIN (SELECT DISTINCT bought_in AS month FROM lines) ON bought_in <= month
    GROUP BY month, user_id, product_id
)
SELECT month, user_id, product_id, CASE WHEN offered THEN 'added' ELSE 'removed' END AS change, product_cnt
FROM standings
QUALIFY offered <> lag(offered, 1, false) OVER (PARTITION BY user_id, product_id ORDER BY month)
