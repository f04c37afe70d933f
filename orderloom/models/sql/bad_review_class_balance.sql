-- uses: bad_review_features
SELECT target_bad_review, count(*) AS n_orders, count(*) / sum(count(*)) OVER () AS class_share
FROM bad_review_features
GROUP BY target_bad_review
