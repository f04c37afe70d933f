-- uses: customer_rfm_segments customer_lifetime_value
SELECT segment, count(*) AS n_customers,
    round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(28, 10), 1)::DOUBLE AS share_pct,
    avg(monetary) AS avg_monetary,
    avg(monetary) / (SELECT nullif(avg(monetary), 0) FROM customer_lifetime_value) AS spend_ratio
FROM customer_rfm_segments JOIN customer_lifetime_value USING (customer_unique_id)
GROUP BY segment
