SELECT run_id, request_seq, symbol, price_date,
       try_cast(fields ->> '/1. open' AS DECIMAL(12, 4)) AS open,
       try_cast(fields ->> '/2. high' AS DECIMAL(12, 4)) AS high,
       try_cast(fields ->> '/3. low' AS DECIMAL(12, 4)) AS low,
       try_cast(fields ->> '/4. close' AS DECIMAL(12, 4)) AS close,
       try_cast(regexp_extract(fields ->> '/5. volume', '^\s*([+-]?\d+)\s*$', 1) AS BIGINT)
           AS volume,
       fetched_at,
       open + high + low + close IS NOT NULL AND volume IS NOT NULL AS is_valid
FROM {series_entries}
WHERE price_date IS NOT NULL
QUALIFY place = max(place) OVER (PARTITION BY run_id, request_seq, price_date)
