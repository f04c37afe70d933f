-- uses: delivered_orders
SELECT customer_state, count(*) AS num_orders,
    avg(epoch(order_estimated_delivery_date - order_purchase_timestamp)) / 86400
        AS avg_promised_days,
    avg(epoch(order_delivered_customer_date - order_purchase_timestamp)) / 86400 AS avg_actual_days,
    avg(100 * is_late::INT) AS late_pct,
    list_sort(list(delay_vs_estimate_days))[ceil(0.95 * count(*))::BIGINT] AS buffer_days
FROM delivered_orders
WHERE order_delivered_customer_date >= order_purchase_timestamp
    AND order_estimated_delivery_date IS NOT NULL
GROUP BY customer_state
