-- uses: delivered_orders
WITH sales AS (
    SELECT seller_id, order_id, is_late, review_score, sum(price) AS price
    FROM order_items JOIN delivered_orders USING (order_id)
    GROUP BY ALL
)
SELECT seller_id, seller_state, count(order_id) AS num_orders,
    coalesce(sum(price), 0)::DOUBLE AS revenue, avg(100 * is_late::INT) AS late_pct,
    avg(review_score) AS avg_review_score,
    rank() OVER (PARTITION BY seller_state ORDER BY coalesce(sum(price), 0) DESC) AS state_rank
FROM sellers LEFT JOIN sales USING (seller_id)
GROUP BY seller_id, seller_state
