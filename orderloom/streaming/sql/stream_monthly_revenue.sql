-- uses: orders_clean
SELECT order_year_month AS year_month, count(*) AS num_payments,
    count(DISTINCT order_id) AS num_orders, coalesce(sum(payment_value), 0)::DOUBLE AS revenue
FROM (SELECT DISTINCT * FROM order_payments) JOIN orders_clean USING (order_id)
WHERE order_status = 'delivered'
GROUP BY ALL
