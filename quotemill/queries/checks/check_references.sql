SELECT symbol, price_date, 'no_calendar_day' AS problem
FROM etf_prices WHERE year(price_date) NOT BETWEEN 2020 AND 2030
UNION ALL
SELECT symbol, price_date,
       if(symbol IN (SELECT symbol FROM dim_etf), 'no_current_version', 'no_fund')
FROM etf_prices WHERE symbol NOT IN (SELECT symbol FROM dim_etf WHERE is_current)
