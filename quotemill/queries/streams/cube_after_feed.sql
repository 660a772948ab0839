WITH merged AS MATERIALIZED {upsert_prices}
SELECT * FROM (WITH etf_prices AS (SELECT * FROM merged) SELECT * FROM {price_cube})
