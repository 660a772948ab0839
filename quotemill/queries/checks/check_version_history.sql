WITH versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY symbol ORDER BY valid_from, etf_key) AS next_from,
           max(etf_key) FILTER (is_current) OVER (PARTITION BY symbol) AS current_key
    FROM dim_etf
)
SELECT *
FROM (
    SELECT etf_key, symbol, unnest([
        CASE WHEN valid_to < valid_from THEN 'backwards' END,
        CASE WHEN ifnull(valid_to, DATE 'infinity') > next_from THEN 'overlap' END,
        CASE WHEN valid_to < next_from THEN 'gap' END,
        CASE WHEN is_current IS NULL OR is_current = (valid_to IS NOT NULL) THEN 'bad_flag' END,
        CASE WHEN is_current AND etf_key <> current_key THEN 'extra_current' END,
        CASE WHEN current_key IS NULL AND next_from IS NULL THEN 'no_current' END]) AS problem
    FROM versions
)
WHERE problem IS NOT NULL
