-- uses: delivered_orders category_labels
SELECT row_number() OVER (ORDER BY avg(review_score), main_category)::INT AS rank,
    main_category, label, count(review_score) AS num_orders,
    round(avg(review_score)::DECIMAL(28, 10), 2)::DOUBLE AS avg_review_score
FROM delivered_orders JOIN category_labels USING (main_category)
GROUP BY main_category, label
HAVING num_orders >= 30
QUALIFY rank <= 6
ORDER BY rank
