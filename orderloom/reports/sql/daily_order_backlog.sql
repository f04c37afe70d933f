-- uses: orders_clean
WITH spans AS (
    SELECT customer_state, order_purchase_timestamp AS opened,
        if(order_status = 'delivered', order_delivered_customer_date, NULL) AS closed,
        CASE WHEN order_estimated_delivery_date IS NOT NULL
            THEN greatest(order_estimated_delivery_date + INTERVAL 24 HOUR, opened) END AS due,
        if(closed < due, NULL, due) AS overdue
    FROM orders_clean LEFT JOIN market_customers USING (customer_id)
    WHERE closed >= opened
        OR opened IS NOT NULL AND order_status IN ('placed', 'confirmed', 'packing', 'in_transit')
), eventful AS (
    SELECT DISTINCT customer_state AS state, unnest([opened, closed, overdue])::DATE AS day
    FROM spans
)
SELECT customer_state, day, count(*) FILTER (opened::DATE = day) AS n_opened,
    count(*) FILTER (closed::DATE = day) AS n_closed,
    count(*) FILTER (overdue::DATE = day) AS n_fell_overdue,
    count(*) FILTER (opened::DATE <= day AND coalesce(closed::DATE > day, true)) AS n_open,
    count(*) FILTER (overdue::DATE <= day AND coalesce(closed::DATE > day, true)) AS n_overdue
FROM eventful JOIN spans ON state IS NOT DISTINCT FROM customer_state
WHERE day IS NOT NULL
GROUP BY customer_state, day
