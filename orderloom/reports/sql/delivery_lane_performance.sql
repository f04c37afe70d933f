-- uses: delivered_orders
WITH lanes AS (
    SELECT DISTINCT seller_state, customer_state, order_id, delivery_days, is_late, review_score
    FROM delivered_orders JOIN order_items USING (order_id) LEFT JOIN sellers USING (seller_id)
)
SELECT seller_state, customer_state, count(*) AS num_orders,
    avg(delivery_days) AS avg_delivery_days, avg(100 * is_late::INT) AS late_pct,
    avg(review_score) AS avg_review_score
FROM lanes
GROUP BY ALL
