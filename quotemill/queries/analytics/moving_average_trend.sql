WITH averages AS (
    SELECT symbol, price_date, close,
           if(count(*) OVER short = 20, sum(close) OVER short * 0.05, NULL)::DECIMAL(14, 6)
               AS short_avg,
           if(count(*) OVER long = 50, sum(close) OVER long * 0.02, NULL)::DECIMAL(14, 6)
               AS long_avg
    FROM etf_prices
    WINDOW short AS (PARTITION BY symbol ORDER BY price_date ROWS 19 PRECEDING),
           long AS (PARTITION BY symbol ORDER BY price_date ROWS 49 PRECEDING)
)
SELECT *,
       ifnull(trend <> lag(trend) OVER (PARTITION BY symbol ORDER BY price_date), false) AS turned
FROM (SELECT *, ['down', 'flat', 'up'][2 + sign(short_avg - long_avg)] AS trend FROM averages)
