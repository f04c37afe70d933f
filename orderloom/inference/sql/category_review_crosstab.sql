-- uses: delivered_orders
WITH busiest AS (
    SELECT main_category, count(*) FILTER (review_score >= 4) AS n_high,
        count(*) FILTER (review_score < 4) AS n_low
    FROM delivered_orders
    WHERE main_category IS NOT NULL AND review_score IS NOT NULL
    GROUP BY main_category
    ORDER BY count(*) DESC, main_category
    LIMIT 8
)
SELECT *, (n_high + n_low) * sum(n_high) OVER () / sum(n_high + n_low) OVER () AS expected_high,
    (n_high + n_low) * sum(n_low) OVER () / sum(n_high + n_low) OVER () AS expected_low
FROM busiest
