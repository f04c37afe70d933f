-- uses: fact_orders
SELECT *, coalesce(payment_value, 0)::DECIMAL(28, 2) AS paid,
    if(is_late, 'Late', 'On-time/Early') AS lateness
FROM fact_orders
WHERE order_status = 'delivered'
