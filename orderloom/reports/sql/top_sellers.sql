-- uses: delivered_orders
SELECT row_number() OVER (ORDER BY sum(price) DESC NULLS LAST, seller_id)::INT AS rank,
    seller_id, seller_state, count(DISTINCT order_id) AS num_orders, sum(price)::DOUBLE AS revenue,
    round(avg(review_score)::DECIMAL(28, 10), 2)::DOUBLE AS avg_review_score
FROM order_items JOIN sellers USING (seller_id) JOIN delivered_orders USING (order_id)
GROUP BY seller_id, seller_state
QUALIFY rank <= 10
ORDER BY rank
