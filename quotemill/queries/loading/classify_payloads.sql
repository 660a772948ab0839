WITH requests AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS document
    FROM api_payloads
),
classified AS (
    SELECT *,
           [k FOR k IN ['Note', 'Information', 'Error Message'] IF k IN json_keys(document)][1]
               AS refusal,
           CASE WHEN http_status BETWEEN 400 AND 599 THEN 'http_error'
                WHEN refusal = 'Error Message' THEN 'api_error'
                WHEN refusal IS NOT NULL THEN 'rate_limited'
                WHEN json_type(document, '/Time Series (Daily)') = 'OBJECT' THEN 'ok'
                ELSE 'invalid' END AS status
    FROM requests
)
SELECT run_id, request_seq, symbol, fetched_at, status,
       CASE WHEN status <> 'http_error' AND json_type(document, '/' || refusal) = 'VARCHAR'
            THEN json_extract_string(document, '/' || refusal) END AS message
FROM classified
