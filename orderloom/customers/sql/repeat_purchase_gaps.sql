-- uses: delivered_orders
WITH gaps AS (
    SELECT customer_unique_id, least(row_number() OVER history, 5)::INT AS order_number,
        epoch(order_purchase_timestamp - lag(order_purchase_timestamp) OVER history) / 86400 AS gap
    FROM delivered_orders
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    WINDOW history AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
)
SELECT order_number, count(*) AS num_orders, count(DISTINCT customer_unique_id) AS num_customers,
    avg(gap) AS avg_gap_days, median(gap) AS median_gap_days
FROM gaps
WHERE order_number > 1
GROUP BY ALL
