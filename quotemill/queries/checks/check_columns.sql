WITH cells AS (
    SELECT 'price_feed' AS table_name, feed_id AS row_id,
           unnest(['symbol', 'price_date', 'open', 'high', 'low', 'close', 'volume'])
               AS column_name,
           unnest([symbol, price_date::VARCHAR, open::VARCHAR, high::VARCHAR, low::VARCHAR,
                   close::VARCHAR, volume::VARCHAR]) AS cell
    FROM price_feed
    UNION ALL
    SELECT 'etf_metadata_log', entry_id,
           unnest(['symbol', 'etf_name', 'category', 'index_tracked', 'currency']),
           unnest([symbol, etf_name, category, index_tracked, currency])
    FROM etf_metadata_log
)
SELECT DISTINCT table_name, row_id, column_name,
       CASE WHEN cell IS NULL AND table_name = 'price_feed' THEN 'missing'
            WHEN column_name IN ('symbol', 'currency') AND length(cell) > 10
              OR column_name = 'category' AND length(cell) > 50
              OR column_name IN ('etf_name', 'index_tracked') AND length(cell) > 100 THEN 'too_long'
            WHEN column_name IN ('open', 'high', 'low', 'close')
             AND abs(try_cast(cell AS DECIMAL(18, 4))) >= 100000000 THEN 'overflow' END AS problem
FROM cells
WHERE problem IS NOT NULL
