WITH RECURSIVE links AS (
    SELECT a.symbol AS source, b.symbol AS target
    FROM {recent_fund_returns} a JOIN {recent_fund_returns} b USING (category, price_date)
    GROUP BY 1, 2
    HAVING count(*) >= 30 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret)
       AND corr(a.ret, b.ret) > 0.9
),
reached(symbol, category, member) AS (
    SELECT symbol, category, symbol FROM {recent_fund_returns} GROUP BY 1, 2 HAVING count(*) >= 30
    UNION
    SELECT symbol, category, target FROM reached JOIN links ON source = member
)
SELECT symbol, category, min(member) AS group_symbol, count(*) AS group_size
FROM reached
GROUP BY symbol, category
