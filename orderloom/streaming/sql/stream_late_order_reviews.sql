-- uses: orders_clean distinct_reviews
SELECT order_id, review_id, review_score, delay_vs_estimate_days,
    review_creation_date < order_delivered_customer_date AS before_delivery
FROM orders_clean JOIN distinct_reviews USING (order_id)
WHERE order_status = 'delivered' AND is_late AND review_score <= 3
    AND review_creation_date BETWEEN order_delivered_customer_date - INTERVAL 30 DAY
        AND order_delivered_customer_date + INTERVAL 30 DAY
