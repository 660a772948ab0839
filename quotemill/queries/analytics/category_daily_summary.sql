SELECT * EXCLUDE (ordered, best),
       ((ordered[(len(ordered) + 1) // 2] + ordered[len(ordered) // 2 + 1])::BIGINT * 0.00005)
           ::DECIMAL(19, 5) AS median_return,
       best AS best_symbol
FROM (
    SELECT category, price_date AS full_date, count(*) AS funds,
           count(*) FILTER (ret > 0) AS rising, count(*) FILTER (ret < 0) AS falling,
           sum(volume)::DECIMAL(38, 0) AS total_volume,
           list(ret ORDER BY ret) FILTER (ret IS NOT NULL) AS ordered,
           first(symbol ORDER BY ret DESC, symbol) FILTER (ret IS NOT NULL) AS best
    FROM {fund_bars}
    GROUP BY category, price_date
)
