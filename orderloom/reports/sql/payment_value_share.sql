WITH totals AS (
    SELECT payment_type, (100 * coalesce(sum(payment_value), 0))::HUGEINT AS cents,
        sum(cents) OVER () AS all_cents
    FROM order_payments JOIN market_orders USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY payment_type
)
SELECT payment_type, cents / 100 AS revenue,
    sign(cents * all_cents)
        * ((2000 * abs(cents) + abs(all_cents)) // nullif(2 * abs(all_cents), 0)) / 10 AS share_pct
FROM totals
