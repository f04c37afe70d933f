-- uses: products_clean
WITH votes AS (
    SELECT order_id, product_category_name_english AS category,
        count(product_category_name_english) AS n
    FROM order_items LEFT JOIN products_clean USING (product_id)
    GROUP BY ALL
)
SELECT order_id, coalesce(first(category ORDER BY n DESC, category), 'unknown') AS main_category
FROM votes
GROUP BY order_id
