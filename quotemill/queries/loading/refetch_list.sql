WITH requests AS (
    SELECT symbol, fetched_at,
           bool_and(status = 'ok') OVER (PARTITION BY run_id ORDER BY request_seq) AS accepted,
           row_number() OVER (PARTITION BY symbol ORDER BY fetched_at, run_id, request_seq) AS place
    FROM {classify_payloads}
)
SELECT symbol, max(fetched_at) FILTER (accepted) AS last_accepted_at,
       count(place) - ifnull(max(place) FILTER (accepted), 0) AS missed_requests, last_loaded_date
FROM etf_metadata LEFT JOIN requests USING (symbol) LEFT JOIN etl_watermark USING (symbol)
GROUP BY symbol, last_loaded_date
HAVING count(place) = 0 OR missed_requests > 0
