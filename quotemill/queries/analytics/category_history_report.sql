SELECT b.category, year(price_date)::INTEGER AS year, quarter(price_date)::INTEGER AS quarter,
       count(*) AS bar_count, count(DISTINCT symbol) AS funds,
       sum(volume)::DECIMAL(38, 0) AS total_volume,
       ((sign(sum(ret)) * ((2 * abs(sum(ret)) + count(ret)) // nullif(2 * count(ret), 0)))
           ::BIGINT * 0.0001)::DECIMAL(18, 4) AS avg_return_pct,
       count(*) FILTER (today.category <> b.category) AS restated_bars
FROM {dated_versions} b LEFT JOIN {current_funds} today USING (symbol)
GROUP BY 1, 2, 3
