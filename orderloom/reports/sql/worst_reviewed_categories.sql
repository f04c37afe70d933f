-- uses: reviews_clean products_clean
WITH categories AS (
    SELECT product_category_name_english AS category, count(*) AS num_reviews,
        round(avg(review_score)::DECIMAL(28, 10), 2)::DOUBLE AS avg_review_score
    FROM order_items JOIN products_clean USING (product_id) JOIN reviews_clean USING (order_id)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY avg_review_score NULLS FIRST, category)::INT AS rank, *
FROM categories
WHERE num_reviews >= 30
QUALIFY rank <= 10
ORDER BY rank
