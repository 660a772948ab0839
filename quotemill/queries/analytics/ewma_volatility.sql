WITH steps AS (
    SELECT symbol, price_date, daily_change_pct,
           row_number() OVER (PARTITION BY symbol ORDER BY price_date) AS step
    FROM {bars} WHERE ret IS NOT NULL
)
SELECT now.symbol, now.price_date, now.daily_change_pct,
       sqrt(sum(if(past.step = 1, 1, 0.06) * pow(0.94, now.step - past.step)
                * pow(past.daily_change_pct::DOUBLE, 2))) AS volatility
FROM steps now JOIN steps past ON past.symbol = now.symbol AND past.step <= now.step
GROUP BY ALL
