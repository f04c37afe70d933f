-- uses: delivered_orders customer_lifetime_value customer_rfm_segments
WITH last_orders AS (
    SELECT customer_unique_id, order_id, customer_state, is_late, review_score
    FROM delivered_orders
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id
        ORDER BY order_purchase_timestamp DESC NULLS LAST, order_id DESC) = 1
), favourites AS (
    SELECT customer_unique_id, main_category
    FROM delivered_orders
    WHERE main_category IS NOT NULL
    GROUP BY customer_unique_id, main_category
    QUALIFY row_number() OVER (
        PARTITION BY customer_unique_id ORDER BY count(*) DESC, main_category) = 1
)
SELECT customer_unique_id, row_number() OVER best_first AS priority, segment, rfm_score, monetary,
    100 * (sum(monetary::DECIMAL(28, 2)) OVER best_first)::DOUBLE / nullif(
        (SELECT sum(monetary::DECIMAL(28, 2)) FROM customer_lifetime_value), 0)
        AS cumulative_revenue_pct,
    order_id AS last_order_id, customer_state, is_late AS last_is_late,
    review_score AS last_review_score, main_category AS top_category
FROM customer_rfm_segments
JOIN customer_lifetime_value USING (customer_unique_id)
JOIN last_orders USING (customer_unique_id)
LEFT JOIN favourites USING (customer_unique_id)
WHERE segment IN ('Champions', 'Loyal Customers')
WINDOW best_first AS (ORDER BY rfm_score DESC, monetary DESC, customer_unique_id)
