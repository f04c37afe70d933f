-- uses: distinct_reviews
SELECT * FROM distinct_reviews
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY review_creation_date DESC NULLS FIRST, review_id DESC) = 1
