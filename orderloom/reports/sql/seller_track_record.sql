-- uses: orders_clean distinct_reviews
WITH sold AS (
    SELECT DISTINCT order_id, seller_id, order_delivered_customer_date AS delivered_at, is_late
    FROM orders_clean JOIN order_items USING (order_id)
    WHERE order_status = 'delivered' AND delivered_at IS NOT NULL
), known AS (
    SELECT own.order_id, own.seller_id, own.delivered_at, earlier.is_late, review_score
    FROM sold own
    LEFT JOIN sold earlier
        ON earlier.seller_id = own.seller_id AND earlier.delivered_at < own.delivered_at
    LEFT JOIN distinct_reviews review
        ON review.order_id = earlier.order_id AND review_creation_date < own.delivered_at
    QUALIFY row_number() OVER (PARTITION BY own.order_id, own.seller_id, earlier.order_id
        ORDER BY review_creation_date DESC, review_id DESC) = 1
)
SELECT order_id, seller_id, delivered_at, count(is_late) AS prior_orders,
    avg(100 * is_late::INT) AS prior_late_pct, count(review_score) AS prior_scored,
    avg(100 * (review_score <= 3)::INT) AS prior_bad_review_pct
FROM known
GROUP BY order_id, seller_id, delivered_at
