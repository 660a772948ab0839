WITH merged AS MATERIALIZED {upsert_prices}, earlier AS MATERIALIZED {fact_prices}
SELECT later.* REPLACE (ifnull(earlier.loaded_at, TIMESTAMP '2024-03-08 22:00:00') AS loaded_at)
FROM (WITH etf_prices AS (SELECT * FROM merged) SELECT * FROM {fact_prices}) later
LEFT JOIN earlier USING (date_key, etf_key, open, high, low, close, volume)
