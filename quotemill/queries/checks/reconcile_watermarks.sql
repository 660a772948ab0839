SELECT symbol, last_loaded_date, max(price_date) AS latest_bar_date,
       CASE WHEN last_loaded_date IS NULL THEN 'no_cursor'
            WHEN latest_bar_date IS NULL THEN 'no_bars'
            WHEN last_loaded_date < latest_bar_date THEN 'behind'
            WHEN last_loaded_date > latest_bar_date THEN 'ahead'
            ELSE 'in_step' END AS state,
       count(price_date) - count(*) FILTER (price_date <= last_loaded_date) AS bars_after_cursor
FROM etl_watermark FULL JOIN etf_prices USING (symbol)
GROUP BY symbol, last_loaded_date
