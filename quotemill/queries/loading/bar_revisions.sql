WITH marked AS (
    SELECT *, (open, high, low, close, volume)
              IS DISTINCT FROM lag((open, high, low, close, volume)) OVER bar AS opens
    FROM {valid_feed}
    WINDOW bar AS (PARTITION BY symbol, price_date ORDER BY feed_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol, price_date ORDER BY feed_id)
              AS revision
    FROM marked
)
SELECT symbol, price_date, revision, feed_id, open, high, low, close, volume, fetched_at,
       count(*) OVER (PARTITION BY symbol, price_date, revision) AS deliveries,
       revision = max(revision) OVER (PARTITION BY symbol, price_date) AS is_latest
FROM numbered
QUALIFY opens
