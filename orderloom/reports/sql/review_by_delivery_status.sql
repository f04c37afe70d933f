-- uses: delivered_orders
SELECT if(order_delivered_customer_date > order_estimated_delivery_date, 'Late', 'On-time/Early')
        AS delivery_status,
    count(*) AS num_orders,
    round(avg(review_score)::DECIMAL(28, 10), 2)::DOUBLE AS avg_review_score
FROM delivered_orders SEMI JOIN order_reviews USING (order_id)
WHERE order_delivered_customer_date IS NOT NULL
GROUP BY ALL
