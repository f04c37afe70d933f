-- uses: orders_clean
SELECT order_year_month AS year_month, count(DISTINCT order_id) AS num_orders,
    sum(payment_value)::DOUBLE AS revenue,
    round(avg(payment_value)::DECIMAL(28, 10), 2)::DOUBLE AS avg_order_value
FROM orders_clean JOIN order_payments USING (order_id)
WHERE order_status = 'delivered'
GROUP BY ALL
ORDER BY year_month NULLS FIRST
