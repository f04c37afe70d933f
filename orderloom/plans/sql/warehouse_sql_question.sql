-- uses: orders_clean products_clean reviews_clean
WITH sales AS (
    SELECT order_id, product_category_name_english AS category, sum(price) AS price
    FROM order_items JOIN products_clean USING (product_id)
    GROUP BY ALL
)
SELECT order_year_month AS year_month, category, count(*) AS num_orders,
    sum(price)::DOUBLE AS revenue,
    count(*) FILTER (order_delivered_customer_date > order_estimated_delivery_date) AS num_late,
    avg(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)
        AS avg_delivery_days,
    avg(review_score) AS avg_review_score
FROM sales JOIN orders_clean USING (order_id) LEFT JOIN reviews_clean USING (order_id)
WHERE order_status = 'delivered'
GROUP BY order_year_month, category
