WITH closes AS (
    SELECT symbol, date_trunc('month', price_date)::DATE AS month_start,
           arg_max(adj_close, price_date) AS last_close
    FROM {adjusted_price_history}
    GROUP BY ALL
),
growths AS (
    SELECT now.symbol, now.month_start, now.last_close / past.last_close AS growth
    FROM closes now JOIN closes past
      ON past.symbol = now.symbol AND past.month_start + INTERVAL 1 MONTH = now.month_start
),
members AS (
    SELECT symbol, (month_start + INTERVAL 1 MONTH)::DATE AS month_start,
           (1 + 5 * (stability_rank - 1) // count(*) OVER (PARTITION BY month_start))::INTEGER
               AS portfolio
    FROM {monthly_stability_ranks}
),
held AS (
    SELECT month_start, portfolio, count(growth) AS funds, count(*) - count(growth) AS unpriced,
           avg(growth) AS growth
    FROM members LEFT JOIN growths USING (symbol, month_start)
    GROUP BY ALL
    HAVING funds > 0
)
SELECT held.*,
       product(held.growth) OVER (PARTITION BY portfolio ORDER BY held.month_start) AS total_growth,
       spy.growth AS benchmark_growth
FROM held LEFT JOIN growths spy ON spy.symbol = 'SPY' AND spy.month_start = held.month_start
