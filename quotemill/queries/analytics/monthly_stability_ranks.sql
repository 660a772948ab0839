WITH ranked AS (
    SELECT symbol, date_trunc('month', price_date)::DATE AS month_start, count(ret) AS observations,
           sqrt((count(ret) * sum(ret * ret) - sum(ret) * sum(ret))::DOUBLE
                / (count(ret) * (count(ret) - 1))) / 10000 AS volatility,
           rank() OVER (PARTITION BY month_start ORDER BY volatility) AS stability_rank
    FROM {bars}
    GROUP BY symbol, month_start
    HAVING count(ret) >= 2
)
SELECT now.*, past.stability_rank - now.stability_rank AS rank_change
FROM ranked now LEFT JOIN ranked past
  ON past.symbol = now.symbol AND past.month_start + INTERVAL 1 MONTH = now.month_start
