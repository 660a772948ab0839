WITH fact AS MATERIALIZED {fact_prices}
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'staging', 'symbol', 'not_null', count(*), count(*) - count(symbol) FROM etf_prices
    UNION ALL SELECT 'staging', 'price_date', 'not_null', count(*), count(*) - count(price_date)
        FROM etf_prices
    UNION ALL SELECT 'staging', 'open', 'not_null', count(*), count(*) - count(open) FROM etf_prices
    UNION ALL SELECT 'staging', 'close', 'not_null', count(*), count(*) - count(close)
        FROM etf_prices
    UNION ALL SELECT 'staging', 'volume', 'not_null', count(*), count(*) - count(volume)
        FROM etf_prices
    UNION ALL SELECT 'staging', 'symbol', 'accepted_values', count(*),
            count(DISTINCT symbol) FILTER (symbol NOT IN (SELECT symbol FROM etf_metadata))
        FROM etf_prices
    UNION ALL SELECT 'fact', 'date_key', 'not_null', count(*), count(*) - count(date_key) FROM fact
    UNION ALL SELECT 'fact', 'etf_key', 'not_null', count(*), count(*) - count(etf_key) FROM fact
    UNION ALL SELECT 'fact', 'market_key', 'not_null', count(*), count(*) - count(market_key)
        FROM fact
) checks(model, column_name, check_name, rows_checked, failures)
