-- uses: delivered_orders
WITH durations AS (
    SELECT lateness AS delivery_status,
        epoch(order_approved_at - order_purchase_timestamp) / 3600 AS approval,
        epoch(order_delivered_carrier_date - order_approved_at) / 3600 AS handling,
        epoch(order_delivered_customer_date - order_delivered_carrier_date) / 3600 AS transit
    FROM delivered_orders
)
SELECT delivery_status, stage, count(*) AS num_orders, avg(duration) AS avg_hours,
    quantile_cont(duration, 0.5) AS median_hours, quantile_cont(duration, 0.9) AS p90_hours
FROM durations UNPIVOT (duration FOR stage IN (approval, handling, transit))
WHERE duration >= 0
GROUP BY ALL
