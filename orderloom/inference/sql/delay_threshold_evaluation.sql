-- uses: delivered_orders
WITH delays AS (
    SELECT unnest(list(DISTINCT delay_vs_estimate_days)) AS threshold,
        coalesce(list(delay_vs_estimate_days) FILTER (review_score <= 3), []) AS bad,
        coalesce(list(delay_vs_estimate_days) FILTER (review_score > 3), []) AS good
    FROM delivered_orders
    WHERE delay_vs_estimate_days IS NOT NULL AND review_score IS NOT NULL
), outcomes AS (
    SELECT threshold, len([x FOR x IN bad IF x >= threshold]) AS tp,
        len([x FOR x IN good IF x >= threshold]) AS fp, len(bad) - tp AS fn, len(good) - fp AS tn,
        len([x FOR x IN bad IF x = threshold])
            * (tn + len([x FOR x IN good IF x = threshold]) / 2) AS wins
    FROM delays
)
SELECT threshold, tp, fp, fn, tn, tp / (tp + fp) AS "precision",
    tp / greatest(tp + fn, 1) AS recall, fp / greatest(fp + tn, 1) AS false_positive_rate,
    2 * tp / (2 * tp + fp + fn) AS f1,
    sum(wins) OVER () / nullif((tp + fn) * (fp + tn), 0) AS roc_auc
FROM outcomes
