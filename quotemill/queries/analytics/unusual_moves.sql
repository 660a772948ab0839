SELECT symbol, price_date, daily_change_pct, n AS observations,
       away::DOUBLE / n / sqrt(scatter::DOUBLE / (n * (n - 1))) AS z_score
FROM (
    SELECT *, count(ret) OVER past AS n, n * ret - sum(ret) OVER past AS away,
           n * sum(ret * ret) OVER past - sum(ret) OVER past * sum(ret) OVER past AS scatter
    FROM {bars}
    WINDOW past AS (PARTITION BY symbol ORDER BY price_date
                    RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
WHERE n >= 10 AND scatter > 0 AND (n - 1) * away * away > 16 * n * scatter
