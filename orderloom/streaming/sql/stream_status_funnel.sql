-- uses: orders_upsert
SELECT order_status, count(*) AS num_orders,
    round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(28, 10), 2)::DOUBLE AS pct_of_all_orders
FROM orders_upsert
GROUP BY order_status
