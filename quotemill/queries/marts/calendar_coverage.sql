SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS full_date,
       year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month,
       rpad(monthname(d), 9, ' ') AS month_name, week(d)::INTEGER AS week,
       day(d)::INTEGER AS day_of_month, dayofweek(d)::INTEGER AS day_of_week,
       rpad(dayname(d), 9, ' ') AS day_name, isodow(d) > 5 AS is_weekend, true AS is_trading_day,
       (SELECT count(*) FROM etf_prices WHERE price_date = d) AS bar_count
FROM (SELECT DATE '2020-01-01' + n::INTEGER AS d FROM range(4018) days(n))
