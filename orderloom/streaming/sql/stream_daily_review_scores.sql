-- uses: distinct_reviews
WITH windowed AS (
    SELECT review_creation_date::DATE - unnest(range(7))::INT AS window_start, review_score
    FROM distinct_reviews
    WHERE review_creation_date IS NOT NULL AND review_score IS NOT NULL
)
SELECT window_start, count(*) AS num_reviews, avg(review_score) AS avg_review_score,
    avg(if(review_score <= 3, 100, 0)) AS bad_review_pct
FROM windowed
GROUP BY ALL
