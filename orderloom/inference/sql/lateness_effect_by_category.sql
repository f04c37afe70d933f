-- uses: delivered_orders
WITH sides AS (
    SELECT main_category, is_late, count(review_score) AS n, avg(review_score) AS mean,
        var_samp(review_score) AS variance
    FROM delivered_orders
    GROUP BY ALL
    HAVING n > 1
)
SELECT main_category, a.n AS n_late, b.n AS n_on_time, a.mean AS mean_late, b.mean AS mean_on_time,
    (a.mean - b.mean) / nullif(sqrt(a.variance / a.n + b.variance / b.n), 0) AS t_statistic,
    (b.mean - a.mean) / nullif(sqrt((a.variance + b.variance) / 2), 0) AS cohens_d
FROM sides a JOIN sides b USING (main_category)
WHERE a.is_late AND NOT b.is_late
