SELECT symbol, year, n AS shared_days, xy::DOUBLE / nullif(xx, 0) AS beta,
       (y - beta * x) / n / 10000 AS alpha, sqrt(yy::DOUBLE / nullif(xx, 0)) AS volatility_ratio,
       sqrt((xx + yy - 2 * xy)::DOUBLE / nullif(n * (n - 1), 0)) / 10000 AS tracking_error
FROM (
    SELECT symbol, year(price_date)::INTEGER AS year, count(*) AS n, sum(spy) AS x, sum(ret) AS y,
           n * sum(spy * spy) - x * x AS xx, n * sum(ret * ret) - y * y AS yy,
           n * sum(spy * ret) - x * y AS xy
    FROM {benchmark_pairs}
    WHERE ret IS NOT NULL AND spy IS NOT NULL
    GROUP BY 1, 2
)
