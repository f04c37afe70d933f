-- uses: delivered_orders
SELECT * FROM (
    SELECT order_id, (review_score <= 3)::INT AS target_bad_review, order_total_value,
        freight_value, n_items, delivery_days, delay_vs_estimate_days, max_installments,
        approval_hours, dominant_payment_type, customer_state
    FROM delivered_orders
)
WHERE COLUMNS(*) IS NOT NULL
