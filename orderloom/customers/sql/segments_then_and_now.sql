-- uses: delivered_orders
WITH periods AS (
    SELECT 'now' AS period, * FROM delivered_orders
    UNION ALL SELECT 'then', * FROM delivered_orders WHERE order_purchase_timestamp < '2018-04-01'
), people AS (
    SELECT period, customer_unique_id, count(*) AS frequency, sum(paid)::DECIMAL(28, 4) AS monetary,
        (1 + floor(epoch(max(max(order_purchase_timestamp)) OVER (PARTITION BY period)
            - max(order_purchase_timestamp)) / 86400))::DECIMAL(28, 4) AS recency_days
    FROM periods
    GROUP BY period, customer_unique_id
    QUALIFY customer_unique_id IS NOT NULL AND count(order_purchase_timestamp) > 0
), sorted AS (
    SELECT period, count(*) AS n, 1 + (n - 1) * unnest([0.2, 0.4, 0.6, 0.8]) AS place,
        list_sort(list(recency_days)) AS r, list_sort(list(monetary)) AS m
    FROM people
    GROUP BY period
), cuts AS (
    SELECT period, n, floor(place)::INT AS below, ceil(place)::INT AS above,
        r[below] + (place - below)::DECIMAL(2, 1) * (r[above] - r[below]) AS recency_cut,
        m[below] + (place - below)::DECIMAL(2, 1) * (m[above] - m[below]) AS monetary_cut
    FROM sorted
), scores AS (
    SELECT period, customer_unique_id,
        (5 - count(*) FILTER (recency_cut < recency_days))::INT AS r_score,
        greatest(1, ceil(
            5 * (row_number() OVER (PARTITION BY period ORDER BY frequency, customer_unique_id) - 1)
                / nullif(n - 1, 0)))::INT AS f_score,
        (1 + count(*) FILTER (monetary_cut < monetary))::INT AS m_score
    FROM people JOIN cuts USING (period)
    GROUP BY period, customer_unique_id, frequency, n
)
SELECT *, r_score + f_score + m_score AS rfm_score,
    CASE WHEN rfm_score >= 13 THEN 'Champions'
        WHEN rfm_score >= 10 THEN 'Loyal Customers'
        WHEN r_score >= 4 THEN 'Recent / New Customers'
        WHEN r_score <= 2 AND rfm_score >= 8 THEN 'At Risk'
        WHEN r_score <= 2 THEN 'Lost / Churned'
        ELSE 'Needs Attention'
    END AS segment
FROM scores
