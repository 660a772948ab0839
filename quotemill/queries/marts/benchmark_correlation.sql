WITH pairs AS (
    SELECT symbol, ret, ret + 0 * spy AS x, spy + 0 * ret AS y
    FROM {benchmark_pairs} SEMI JOIN {current_funds} USING (symbol)
    WHERE price_date BETWEEN DATE '2023-11-17' AND DATE '2030-12-31'
      AND 'SPY' IN (SELECT symbol FROM dim_etf WHERE is_current)
),
funds AS (
    SELECT symbol, count(*) AS observations, nullif(count(ret), 0) AS n, sum(ret) AS total,
           sqrt((n * sum(ret * ret) - total * total)::DOUBLE / nullif(n * (n - 1), 0)) AS deviation,
           (count(x) * sum(x * y) - sum(x) * sum(y))::DOUBLE / nullif(sqrt(
               (count(x) * sum(x * x) - sum(x) * sum(x))::DOUBLE
               * (count(x) * sum(y * y) - sum(y) * sum(y))::DOUBLE), 0) AS r
    FROM pairs
    GROUP BY symbol
)
SELECT symbol, observations,
       (round(r * 10000)::BIGINT * 0.0001)::DECIMAL(18, 4) AS correlation_vs_spy,
       ((sign(total) * ((2 * abs(total) + n) // (2 * n)))::BIGINT * 0.0001)::DECIMAL(18, 4)
           AS avg_daily_return,
       (round(deviation)::BIGINT * 0.0001)::DECIMAL(18, 4) AS return_stddev,
       -- The report's labels, from very high down to negative.
       CASE WHEN r > 0.9 THEN 'Bardzo wysoka' WHEN r > 0.7 THEN 'Wysoka'
            WHEN r > 0.5 THEN 'Umiarkowana' WHEN r > 0 THEN 'Niska' ELSE 'Ujemna' END
           AS correlation_label
FROM funds
