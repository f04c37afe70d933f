-- uses: customer_lifetime_value
WITH tenths AS (
    SELECT monetary,
        1 + 10 * (row_number() OVER (ORDER BY monetary DESC) - 1) // count(*) OVER () AS tenth
    FROM customer_lifetime_value
), totals AS (
    SELECT tenth::INT AS spend_group, count(*) AS n_customers, min(monetary) AS min_spend,
        sum(monetary) AS revenue
    FROM tenths
    GROUP BY tenth
)
SELECT *, 100 * revenue / nullif(sum(revenue) OVER (), 0) AS share_pct,
    100 * sum(revenue) OVER (ORDER BY spend_group) / nullif(sum(revenue) OVER (), 0)
        AS cumulative_share_pct
FROM totals
