-- uses: delivered_orders customer_lifetime_value
SELECT coalesce(sum(paid), 0)::DOUBLE AS total_revenue, count(*) AS total_orders,
    round((sum(paid) / nullif(count(payment_value), 0))::DECIMAL(28, 10), 2)::DOUBLE
        AS avg_order_value,
    round(avg(review_score)::DECIMAL(28, 10), 2)::DOUBLE AS avg_review_score,
    round(avg(if(is_late, 0, 100))::DECIMAL(28, 10), 1)::DOUBLE AS on_time_rate,
    (SELECT round(avg(if(frequency > 1, 100, 0))::DECIMAL(28, 10), 2)::DOUBLE
        FROM customer_lifetime_value) AS repeat_customer_rate,
    (SELECT count(*) FROM customer_lifetime_value) AS unique_customers,
    round(avg(delivery_days)::DECIMAL(28, 10), 1)::DOUBLE AS avg_delivery_days
FROM delivered_orders
