-- uses: delivered_orders
WITH purchases AS (
    SELECT customer_unique_id AS person, order_purchase_timestamp AS purchased, order_id,
        order_delivered_customer_date AS arrived, lateness, review_score
    FROM delivered_orders
    WHERE person IS NOT NULL AND purchased IS NOT NULL
), first_orders AS (
    SELECT *, arrived + INTERVAL 180 DAY AS deadline
    FROM purchases
    QUALIFY row_number() OVER (PARTITION BY person ORDER BY purchased, order_id) = 1
), followed AS (
    SELECT lateness, review_score, EXISTS (
        FROM purchases later
        WHERE later.person = f.person
            AND later.purchased > f.arrived AND later.purchased <= f.deadline) AS came_back
    FROM first_orders f
    WHERE arrived >= purchased AND deadline <= (SELECT max(purchased) FROM purchases)
)
SELECT lateness AS delivery_status, review_score, count(*) AS num_customers,
    count(*) FILTER (came_back) AS num_repeat, 100 * num_repeat / num_customers AS repeat_pct
FROM followed
GROUP BY lateness, review_score
