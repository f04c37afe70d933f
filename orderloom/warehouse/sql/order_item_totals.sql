SELECT order_id, count(*) AS n_items,
    sum(coalesce(price, 0))::DOUBLE AS items_price,
    sum(coalesce(i.freight_value, 0))::DOUBLE AS freight_value,
    count(DISTINCT seller_id) AS n_distinct_sellers,
    count(DISTINCT product_id) AS n_distinct_products,
    (sum(coalesce(price, 0)) + sum(coalesce(i.freight_value, 0)))::DOUBLE AS order_total_value
FROM order_items i
GROUP BY order_id
