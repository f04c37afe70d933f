WITH parsed AS (
    SELECT order_id, customer_id, order_status,
        try_strptime(
            regexp_extract(
                regexp_replace(COLUMNS('_(timestamp|at|date)$'), '^0000', ''),
                '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
            '%Y-%m-%d %H:%M:%S')
    FROM market_orders
)
SELECT *,
    CASE WHEN order_delivered_customer_date >= order_purchase_timestamp
        THEN floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)
    END::INT AS delivery_days,
    floor(epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400)::INT
        AS delay_vs_estimate_days,
    coalesce(delay_vs_estimate_days > 0, false) AS is_late,
    epoch(order_approved_at - order_purchase_timestamp) / 3600 AS approval_hours,
    strftime(order_purchase_timestamp, '%Y-%m') AS order_year_month
FROM parsed
