-- uses: dated_orders
WITH weeks AS (
    SELECT customer_id, date_trunc('week', sent_at)::DATE AS week, min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM dated_orders
    WHERE sent_at IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM weeks GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, count(DISTINCT customer_id) AS active_customers,
    cohort_size, count(DISTINCT customer_id) / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
