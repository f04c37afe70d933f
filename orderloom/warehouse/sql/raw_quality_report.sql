-- uses: orders_clean distinct_reviews
WITH order_checks AS (
    SELECT
        (o.order_purchase_timestamp IS NOT NULL AND c.order_purchase_timestamp IS NULL)
        OR (o.order_approved_at IS NOT NULL AND c.order_approved_at IS NULL)
        OR (o.order_delivered_carrier_date IS NOT NULL AND c.order_delivered_carrier_date IS NULL)
        OR (o.order_delivered_customer_date IS NOT NULL AND c.order_delivered_customer_date IS NULL)
        OR (o.order_estimated_delivery_date IS NOT NULL AND c.order_estimated_delivery_date IS NULL)
            AS unreadable_order_time,
        o.order_status = 'delivered' AND c.order_delivered_customer_date IS NULL
            AS delivered_without_date,
        c.order_delivered_customer_date < c.order_purchase_timestamp AS delivered_before_purchase,
        o.customer_id NOT IN (SELECT customer_id FROM market_customers) AS order_without_customer,
        o.order_id NOT IN (SELECT order_id FROM order_items) AS order_without_items,
        o.order_id NOT IN (SELECT order_id FROM order_payments) AS order_without_payment,
        o.order_id NOT IN (SELECT order_id FROM order_reviews) AS order_without_review
    FROM market_orders o JOIN orders_clean c USING (order_id)
), item_checks AS (
    SELECT order_id NOT IN (SELECT order_id FROM market_orders) AS item_without_order,
        product_id NOT IN (SELECT product_id FROM products) AS item_without_product,
        seller_id NOT IN (SELECT seller_id FROM sellers) AS item_without_seller
    FROM order_items
), review_checks AS (
    SELECT r.order_id NOT IN (SELECT order_id FROM market_orders) AS review_without_order,
        r.review_creation_date IS NOT NULL AND d.review_creation_date IS NULL
            AS unreadable_review_date,
        row_number() OVER (PARTITION BY r.order_id) > 1 AS surplus_reviews
    FROM order_reviews r JOIN distinct_reviews d USING (order_id, review_id)
), product_checks AS (
    SELECT product_category_name IS NULL AS missing_category,
        product_category_name IS NOT NULL AND product_category_name_english IS NULL
            AS untranslated_category,
        (isnan(product_weight_g) OR isnan(product_length_cm) OR isnan(product_height_cm)
            OR isnan(product_width_cm)) IS NOT FALSE AS missing_measure
    FROM products LEFT JOIN category_translation USING (product_category_name)
), payment_checks AS (
    SELECT order_id NOT IN (SELECT order_id FROM market_orders) AS payment_without_order
    FROM order_payments
), totals AS (
    SELECT *
    FROM (SELECT [count(nullif(COLUMNS(*), false)), count(*)] FROM order_checks)
    POSITIONAL JOIN (SELECT [count(nullif(COLUMNS(*), false)), count(*)] FROM item_checks)
    POSITIONAL JOIN (SELECT [count(nullif(COLUMNS(*), false)), count(*)] FROM review_checks)
    POSITIONAL JOIN (SELECT [count(nullif(COLUMNS(*), false)), count(*)] FROM product_checks)
    POSITIONAL JOIN (SELECT [count(nullif(COLUMNS(*), false)), count(*)] FROM payment_checks)
)
SELECT check_name, counts[1] AS n_bad, counts[2] AS n_rows
FROM totals UNPIVOT (counts FOR check_name IN (COLUMNS(*)))
