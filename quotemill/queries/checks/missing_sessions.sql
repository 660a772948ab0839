WITH grid AS (
    SELECT l.symbol, s.price_date AS day, p.symbol IS NULL AS is_missed,
           count(p.symbol) OVER (PARTITION BY l.symbol ORDER BY s.price_date) AS attended
    FROM (
        SELECT symbol, min(price_date) AS born, max(price_date) AS ended FROM etf_prices GROUP BY 1
    ) l
    JOIN etf_prices s ON s.symbol = 'SPY' AND s.price_date BETWEEN born AND ended
    LEFT JOIN etf_prices p ON p.symbol = l.symbol AND p.price_date = s.price_date
)
SELECT symbol, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missed_sessions
FROM grid
WHERE is_missed
GROUP BY symbol, attended
