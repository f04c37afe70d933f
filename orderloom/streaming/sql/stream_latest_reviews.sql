-- uses: reviews_clean
SELECT * EXCLUDE (review_comment_message)
FROM reviews_clean
JOIN (SELECT order_id, count(*) AS n_reviews FROM distinct_reviews GROUP BY ALL) USING (order_id)
