SELECT payment_type, count(DISTINCT order_id) AS num_orders,
    sum(payment_value)::DOUBLE AS total_value,
    round(avg(payment_installments)::DECIMAL(28, 10), 1)::DOUBLE AS avg_installments
FROM order_payments
GROUP BY ALL
ORDER BY total_value DESC NULLS LAST, payment_type NULLS FIRST
