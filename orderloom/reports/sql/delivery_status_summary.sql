-- uses: delivered_orders
SELECT lateness AS delivery_status, count(*) AS num_orders,
    round(avg(review_score)::DECIMAL(28, 10), 2)::DOUBLE AS avg_review_score
FROM delivered_orders
GROUP BY ALL
