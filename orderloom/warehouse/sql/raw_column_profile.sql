WITH cells AS (
    SELECT 'market_orders' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM market_orders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'market_customers', * FROM (SELECT COLUMNS(*)::TEXT FROM market_customers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_items', * FROM (SELECT COLUMNS(*)::TEXT FROM order_items)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_payments', * FROM (SELECT COLUMNS(*)::TEXT FROM order_payments)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_reviews', * FROM (SELECT COLUMNS(*)::TEXT FROM order_reviews)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'products', * FROM (SELECT COLUMNS(*)::TEXT FROM products)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'sellers', * FROM (SELECT COLUMNS(*)::TEXT FROM sellers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'category_translation', *
        FROM (SELECT COLUMNS(*)::TEXT FROM category_translation)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'geolocation', *
        FROM (SELECT regexp_replace(COLUMNS(*)::TEXT, '^-0\.0$', '0.0') FROM geolocation)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), loaded AS (
    SELECT table_name, column_name, data_type, cells.table_name AS present,
        if(cell = '' OR data_type = 'DOUBLE' AND cell LIKE '%nan', NULL, cell) AS cell
    FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
)
SELECT table_name, column_name, count(present) AS n_rows, n_rows - count(cell) AS n_null,
    count(DISTINCT cell) AS n_distinct,
    CASE WHEN data_type = 'VARCHAR' THEN coalesce(sum(length(cell)), 0) END::BIGINT AS n_chars
FROM loaded
WHERE table_name IN ('market_orders', 'market_customers', 'order_items', 'order_payments',
    'order_reviews', 'products', 'sellers', 'category_translation', 'geolocation')
GROUP BY table_name, column_name, data_type
