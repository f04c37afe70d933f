-- uses: order_main_category
WITH letters AS (
    SELECT main_category, unnest(generate_series(1, length(main_category))) AS place
    FROM (SELECT DISTINCT main_category FROM order_main_category)
)
SELECT main_category,
    string_agg(
        CASE WHEN main_category[place] = '_' THEN ' '
            WHEN regexp_matches(main_category[place - 1], '\pL') THEN lower(main_category[place])
            ELSE upper(main_category[place])
        END, '' ORDER BY place) AS label
FROM letters
GROUP BY main_category
UNION ALL SELECT '', ''
