-- uses: delivered_orders
SELECT customer_unique_id,
    1 + floor(epoch((SELECT max(order_purchase_timestamp) FROM delivered_orders)
        - max(order_purchase_timestamp)) / 86400)::INT AS recency_days,
    count(*) AS frequency, sum(paid)::DOUBLE AS monetary,
    greatest(
        floor(epoch(max(order_purchase_timestamp) - min(order_purchase_timestamp)) / 86400) / 30, 1)
        AS lifespan_months,
    monetary / lifespan_months * 12 AS clv_annualized
FROM delivered_orders
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
HAVING count(order_purchase_timestamp) > 0
