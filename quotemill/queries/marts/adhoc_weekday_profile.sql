SELECT category, dayofweek(price_date)::INTEGER AS day_of_week,
       (SELECT market_code FROM {chosen_market}) AS market_code,
       count(*) AS bar_count, count(DISTINCT symbol) AS funds,
       sum(volume)::DECIMAL(38, 0) AS total_volume,
       ((sign(sum(ret)) * ((2 * abs(sum(ret)) + count(ret)) // nullif(2 * count(ret), 0)))
           ::BIGINT * 0.0001)::DECIMAL(18, 4) AS avg_return_pct
FROM {fund_bars}
WHERE EXISTS {chosen_market}
GROUP BY category, day_of_week
