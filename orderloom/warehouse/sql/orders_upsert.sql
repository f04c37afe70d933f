WITH versions AS (
    SELECT * FROM market_orders UNION ALL BY NAME SELECT * FROM order_updates
)
SELECT * EXCLUDE (update_id, updated_at), update_id AS last_update_id,
    CASE WHEN update_id IS NULL THEN 'kept'
        WHEN order_id IN (SELECT order_id FROM market_orders) THEN 'updated'
        ELSE 'inserted'
    END AS change
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
