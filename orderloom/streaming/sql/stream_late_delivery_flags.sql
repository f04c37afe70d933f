WITH deliveries AS (
    SELECT order_id, customer_id, update_id, updated_at,
        try_strptime(
            regexp_extract(
                regexp_replace(COLUMNS('_date$'), '^0000', ''), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
            '%Y-%m-%d %H:%M:%S')
    FROM order_updates
    WHERE order_status = 'delivered'
)
SELECT order_id, updated_at AS flagged_at,
    floor(epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400)::INT
        AS delay_vs_estimate_days,
    customer_unique_id, customer_state
FROM deliveries LEFT JOIN market_customers USING (customer_id)
WHERE order_delivered_customer_date >= order_estimated_delivery_date + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, update_id) = 1
