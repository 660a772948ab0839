SELECT run_id, min(fetched_at) AS started_at,
       CASE WHEN stop_seq IS NULL THEN 'complete'
            WHEN bool_or(request_seq = stop_seq AND status = 'rate_limited') THEN 'stopped'
            ELSE 'failed' END AS outcome,
       count(*) AS requests,
       count(*) FILTER (stop_seq IS NULL OR request_seq < stop_seq) AS accepted,
       count(*) FILTER (request_seq > stop_seq) AS skipped,
       stop_seq,
       min(symbol) FILTER (request_seq = stop_seq) AS stop_symbol,
       min(status) FILTER (request_seq = stop_seq) AS stop_status
FROM (
    SELECT *, min(request_seq) FILTER (status <> 'ok') OVER (PARTITION BY run_id) AS stop_seq
    FROM {classify_payloads}
)
GROUP BY run_id, stop_seq
