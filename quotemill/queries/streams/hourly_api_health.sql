SELECT date_trunc('hour', fetched_at) AS hour_start, status, count(*) AS requests,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM {classify_payloads}
GROUP BY hour_start, status
