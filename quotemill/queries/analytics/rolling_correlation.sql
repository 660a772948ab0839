SELECT symbol, price_date, n AS shared_days,
       (n * xy - x * y)::DOUBLE
           / nullif(sqrt((n * xx - x * x)::DOUBLE * (n * yy - y * y)::DOUBLE), 0) AS correlation
FROM (
    SELECT symbol, price_date,
           count(a) OVER past AS n, sum(a) OVER past AS x, sum(b) OVER past AS y,
           sum(a * a) OVER past AS xx, sum(b * b) OVER past AS yy, sum(a * b) OVER past AS xy
    FROM (SELECT *, ret + 0 * spy AS a, spy + 0 * ret AS b FROM {benchmark_pairs})
    WINDOW past AS (PARTITION BY symbol ORDER BY price_date RANGE INTERVAL 90 DAYS PRECEDING)
)
