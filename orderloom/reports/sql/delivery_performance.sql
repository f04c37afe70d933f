-- uses: delivered_orders
SELECT if(order_delivered_customer_date > order_estimated_delivery_date, 'Late', 'On-time/Early')
        AS delivery_status,
    count(*) AS num_orders,
    round(avg(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)
        ::DECIMAL(28, 10), 1)::DOUBLE AS avg_delivery_days
FROM delivered_orders
WHERE order_delivered_customer_date IS NOT NULL
GROUP BY ALL
