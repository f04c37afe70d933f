-- uses: delivered_orders products_clean
SELECT row_number() OVER (
        ORDER BY sum(price) DESC NULLS LAST, product_category_name_english)::INT AS rank,
    product_category_name_english AS category, count(DISTINCT order_id) AS num_orders,
    sum(price)::DOUBLE AS revenue, round(avg(price)::DECIMAL(28, 10), 2)::DOUBLE AS avg_item_price
FROM order_items JOIN products_clean USING (product_id) SEMI JOIN delivered_orders USING (order_id)
GROUP BY product_category_name_english
QUALIFY rank <= 10
ORDER BY rank
