-- uses: delivered_orders
SELECT customer_unique_id, min(order_purchase_timestamp) AS first_purchase,
    max(order_purchase_timestamp) AS last_purchase, count(*) AS frequency,
    sum(paid)::DOUBLE AS monetary, frequency > 1 AS is_repeat
FROM delivered_orders
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
