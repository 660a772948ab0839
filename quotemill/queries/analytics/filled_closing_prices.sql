WITH lives AS (
    SELECT symbol, min(price_date) AS born, max(price_date) AS ended,
           arg_min(close, price_date) AS base
    FROM etf_prices GROUP BY symbol
),
grid AS (
    SELECT l.symbol, base, s.price_date AS full_date
    FROM lives l JOIN etf_prices s ON s.symbol = 'SPY' AND s.price_date BETWEEN born AND ended
)
SELECT g.symbol, full_date, price_date AS source_date, close, price_date <> full_date AS is_filled,
       100 * close::DOUBLE / nullif(base, 0)::DOUBLE AS rebased_close
FROM grid g ASOF JOIN etf_prices p ON g.symbol = p.symbol AND full_date >= price_date
