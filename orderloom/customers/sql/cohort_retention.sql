-- uses: delivered_orders
WITH purchases AS (
    SELECT customer_unique_id, order_purchase_timestamp,
        min(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id) AS first_purchase,
        strftime(first_purchase, '%Y-%m') AS cohort_month
    FROM delivered_orders
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS people FROM purchases GROUP BY ALL
)
SELECT cohort_month,
    date_diff('month', first_purchase, order_purchase_timestamp)::INT AS months_since,
    count(DISTINCT customer_unique_id) AS active_customers, count(*) AS num_orders,
    max(people) AS cohort_size, 100 * active_customers / cohort_size AS retention_pct
FROM purchases JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since
