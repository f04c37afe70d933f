-- uses: fact_orders
SELECT order_id, order_status, order_total_value, payment_value,
    round(coalesce(payment_value, 0) - coalesce(order_total_value, 0), 2) AS difference,
    CASE WHEN order_total_value IS NULL AND payment_value IS NULL THEN 'no_items_no_payment'
        WHEN order_total_value IS NULL THEN 'no_items'
        WHEN payment_value IS NULL THEN 'no_payment'
        WHEN difference > 0 THEN 'overpaid'
        ELSE 'underpaid'
    END AS issue
FROM fact_orders
WHERE (order_total_value = payment_value) IS NOT TRUE
