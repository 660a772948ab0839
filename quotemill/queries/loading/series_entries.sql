-- Every entry of the usable responses' series, with its place and, if it is good, its date.
WITH usable AS MATERIALIZED (
    SELECT DISTINCT p.*
    FROM api_payloads p JOIN {classify_payloads} c USING (run_id, request_seq)
    WHERE status = 'ok'
),
entries AS (
    SELECT run_id, request_seq, symbol, fetched_at,
           unnest(json_keys(series)) AS date_text, unnest(json_extract(series, '$.*')) AS fields,
           generate_subscripts(json_keys(series), 1) AS place
    FROM (SELECT *, json_extract(body, '/Time Series (Daily)') AS series FROM usable)
)
SELECT *,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d?-\d\d?') AND date_text NOT LIKE '0000%'
            THEN try_cast(date_text AS DATE) END AS price_date
FROM entries
