-- The 16 roll-ups of the relation cube_bars, which the enclosing statement defines.
WITH totals AS (
    SELECT symbol, category, y, q, grouping_id(symbol, category, y, q)::INTEGER AS collapsed,
           count(*) AS bars, sum(c) AS closes, min(close) AS min_close, max(close) AS max_close,
           sum(volume) AS shares, nullif(count(ret), 0) AS n, sum(ret) AS total,
           sum(ret * ret) AS squares
    FROM (
        SELECT *, year(price_date)::VARCHAR AS y, quarter(price_date)::VARCHAR AS q FROM cube_bars
    )
    GROUP BY CUBE (symbol, category, y, q)
)
SELECT ifnull(symbol, '(wszystkie)') AS symbol, ifnull(category, '(wszystkie)') AS category,
       ifnull(y, '(wszystkie)') AS year, ifnull(q, '(wszystkie)') AS quarter,
       collapsed // 8 AS is_symbol_subtotal, collapsed // 4 % 2 AS is_category_subtotal,
       collapsed // 2 % 2 AS is_year_subtotal, collapsed % 2 AS is_quarter_subtotal,
       bars AS trading_days,
       ((sign(closes) * ((2 * abs(closes) + bars) // nullif(2 * bars, 0)))::BIGINT * 0.0001)
           ::DECIMAL(12, 4) AS avg_close,
       min_close, max_close, shares::DECIMAL(38, 0) AS total_volume,
       ((sign(total) * ((2 * abs(total) + n) // (2 * n)))::BIGINT * 0.0001)::DECIMAL(18, 4)
           AS avg_return_pct,
       (round(sqrt((n * squares - total * total)::DOUBLE / nullif(n * n - n, 0)))::BIGINT * 0.0001)
           ::DECIMAL(18, 4) AS volatility_stddev
FROM totals
