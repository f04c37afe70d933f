-- uses: delivered_orders
SELECT CASE grouping(customer_state, order_year_month)
        WHEN 0 THEN 'state_month' WHEN 1 THEN 'state' WHEN 2 THEN 'month' ELSE 'total'
    END AS level,
    customer_state, order_year_month AS year_month, count(*) AS num_orders,
    count(DISTINCT customer_unique_id) AS unique_customers, sum(paid)::DOUBLE AS revenue,
    avg(review_score) AS avg_review_score, avg(if(is_late, 0, 100)) AS on_time_rate
FROM delivered_orders
GROUP BY CUBE (customer_state, order_year_month)
HAVING count(*) > 0
