WITH days AS (
    SELECT symbol, price_date, ret > spy AS won,
           row_number() OVER (PARTITION BY symbol ORDER BY price_date)
               - row_number() OVER (PARTITION BY symbol, ret > spy ORDER BY price_date) AS run
    FROM {benchmark_pairs}
    WHERE ret IS NOT NULL AND spy IS NOT NULL
),
longest AS (
    SELECT symbol, count(*) AS wins, min(price_date) AS streak_start, max(price_date) AS streak_end
    FROM days WHERE won GROUP BY symbol, run
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY wins DESC, streak_start) = 1
)
SELECT symbol, count(*) AS compared_days, count(*) FILTER (won) AS winning_days,
       ifnull(wins, 0) AS longest_streak, streak_start, streak_end
FROM days LEFT JOIN longest USING (symbol)
GROUP BY ALL
