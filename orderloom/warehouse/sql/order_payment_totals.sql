SELECT order_id, sum(coalesce(p.payment_value, 0))::DOUBLE AS payment_value,
    max(payment_installments) AS max_installments,
    count(DISTINCT payment_type) AS n_payment_methods,
    first(payment_type ORDER BY p.payment_value DESC NULLS LAST, payment_sequential)
        AS dominant_payment_type
FROM order_payments p
GROUP BY order_id
