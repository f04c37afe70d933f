SELECT DISTINCT order_id, review_id, review_score, review_comment_message,
    CASE WHEN review_creation_date SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
            AND review_creation_date NOT LIKE '0000%'
        THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S')
    END AS review_creation_date,
    coalesce(length(review_comment_message), 0) > 0 AS has_comment
FROM order_reviews
