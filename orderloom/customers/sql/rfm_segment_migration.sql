-- uses: segments_then_and_now
WITH moves AS (
    SELECT coalesce(max(segment) FILTER (period = 'then'), 'Not yet a customer') AS from_segment,
        max(segment) FILTER (period = 'now') AS to_segment
    FROM segments_then_and_now
    GROUP BY customer_unique_id
)
SELECT from_segment, to_segment, count(*) AS n_customers,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS pct_of_from
FROM moves
GROUP BY from_segment, to_segment
