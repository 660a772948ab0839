SELECT price_date AS full_date, year(price_date)::INTEGER AS year,
       rpad(monthname(price_date), 9, ' ') AS month_name,
       rpad(dayname(price_date), 9, ' ') AS day_name,
       symbol, etf_name, category, open, high, low, close, volume,
       daily_change, daily_change_pct, daily_spread_pct,
       rank() OVER (PARTITION BY price_date ORDER BY ret DESC NULLS FIRST) AS daily_rank
FROM {fund_bars}
ORDER BY full_date DESC, daily_rank, symbol
