WITH RECURSIVE kept(symbol, pass, ret) AS (
    SELECT symbol, 0, ret FROM {bars} WHERE ret IS NOT NULL
    UNION ALL
    SELECT symbol, pass + 1, ret
    FROM (
        SELECT *, count(*) OVER fund AS n, n * ret - sum(ret) OVER fund AS away,
               (n - 1) * away * away
                   > 16 * n * (n * sum(ret * ret) OVER fund
                               - sum(ret) OVER fund * sum(ret) OVER fund)
                   AS is_outlier
        FROM kept
        WINDOW fund AS (PARTITION BY symbol)
    )
    QUALIFY NOT is_outlier AND bool_or(is_outlier) OVER (PARTITION BY symbol)
),
passes AS (
    SELECT symbol, pass, count(*) AS n,
           sqrt((n * sum(ret * ret) - sum(ret) * sum(ret))::DOUBLE / nullif(n * (n - 1), 0)) / 10000
               AS deviation
    FROM kept GROUP BY symbol, pass
)
SELECT symbol, max(n) AS observations, max(n) - min(n) AS dropped, max(pass) AS rounds,
       arg_max_null(deviation, pass) AS volatility
FROM passes
GROUP BY symbol
