SELECT DISTINCT run_id, request_seq, symbol, fetched_at, date_text
FROM {series_entries}
WHERE price_date IS NULL
