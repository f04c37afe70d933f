SELECT order_status, count(*) AS num_orders,
    round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(28, 10), 2)::DOUBLE AS pct_of_all_orders
FROM market_orders
GROUP BY order_status
ORDER BY num_orders DESC, order_status NULLS FIRST
