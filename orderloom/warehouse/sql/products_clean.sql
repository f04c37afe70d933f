WITH filled AS (
    SELECT product_id, coalesce(product_category_name, 'unknown') AS product_category_name,
        CASE WHEN NOT isnan(COLUMNS('_(g|cm)$')) THEN COLUMNS('_(g|cm)$') END
    FROM products
)
SELECT product_id, product_category_name,
    coalesce(product_category_name_english, product_category_name) AS product_category_name_english,
    coalesce(product_weight_g, median(product_weight_g) OVER ()) AS product_weight_g,
    coalesce(product_length_cm, median(product_length_cm) OVER ()) AS product_length_cm,
    coalesce(product_height_cm, median(product_height_cm) OVER ()) AS product_height_cm,
    coalesce(product_width_cm, median(product_width_cm) OVER ()) AS product_width_cm
FROM filled LEFT JOIN category_translation USING (product_category_name)
