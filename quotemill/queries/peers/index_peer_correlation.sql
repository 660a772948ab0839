SELECT symbol_a, symbol_b, index_tracked, n AS shared_days,
       xy::DOUBLE / nullif(sqrt(xx::DOUBLE * yy::DOUBLE), 0) AS correlation,
       sqrt((xx + yy - 2 * xy)::DOUBLE / (n * (n - 1))) / 10000 AS tracking_error
FROM (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, index_tracked, count(*) AS n,
           n * sum(a.ret * a.ret) - sum(a.ret) * sum(a.ret) AS xx,
           n * sum(b.ret * b.ret) - sum(b.ret) * sum(b.ret) AS yy,
           n * sum(a.ret * b.ret) - sum(a.ret) * sum(b.ret) AS xy
    FROM {recent_fund_returns} a JOIN {recent_fund_returns} b USING (index_tracked, price_date)
    WHERE a.symbol < b.symbol
    GROUP BY 1, 2, 3
)
WHERE n >= 30
