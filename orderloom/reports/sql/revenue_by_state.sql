-- uses: delivered_orders
SELECT customer_state, count(DISTINCT order_id) AS num_orders,
    sum(p.payment_value)::DOUBLE AS revenue,
    round(avg(p.payment_value)::DECIMAL(28, 10), 2)::DOUBLE AS avg_order_value
FROM delivered_orders JOIN order_payments p USING (order_id)
WHERE customer_unique_id IS NOT NULL
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, customer_state NULLS FIRST
