WITH fact AS MATERIALIZED {backfill_fact}
SELECT 'fact' AS model, column_name, check_name, (SELECT count(*) FROM fact) AS rows_checked,
       failures, failures = 0 AS passed
FROM (
    SELECT 'etf_key,date_key', 'unique', count(*)
        FROM (SELECT 1 FROM fact GROUP BY date_key, etf_key HAVING count(*) > 1)
    UNION ALL SELECT 'date_key', 'foreign_key', count(*)
        FROM fact ANTI JOIN {calendar_coverage} USING (date_key)
    UNION ALL SELECT 'etf_key', 'foreign_key', count(*) FROM fact ANTI JOIN dim_etf USING (etf_key)
    UNION ALL SELECT 'market_key', 'foreign_key', count(*)
        FROM fact ANTI JOIN dim_market USING (market_key)
) checks(column_name, check_name, failures)
