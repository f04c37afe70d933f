-- uses: customer_lifetime_value
SELECT measure, count(x) AS n_customers, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (
    SELECT recency_days, frequency, monetary FROM customer_lifetime_value
    UNION ALL SELECT NULL, NULL, NULL
) UNPIVOT INCLUDE NULLS (x FOR measure IN (recency_days, frequency, monetary))
GROUP BY measure
