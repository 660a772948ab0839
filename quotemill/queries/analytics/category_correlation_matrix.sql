WITH medians AS (
    SELECT category, full_date, (median_return * 100000)::HUGEINT AS m
    FROM {category_daily_summary} WHERE median_return IS NOT NULL
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS shared_days,
       (count(*) * sum(a.m * b.m) - sum(a.m) * sum(b.m))::DOUBLE / nullif(sqrt(
           (count(*) * sum(a.m * a.m) - sum(a.m) * sum(a.m))::DOUBLE
           * (count(*) * sum(b.m * b.m) - sum(b.m) * sum(b.m))::DOUBLE), 0) AS correlation
FROM medians a JOIN medians b ON a.full_date = b.full_date AND a.category < b.category
GROUP BY a.category, b.category
