SELECT etf_key, symbol, etf_name, category, index_tracked, currency, valid_from,
       ends AS valid_to, ends IS NULL AS is_current,
       ends IS DISTINCT FROM v.valid_to OR (ends IS NULL) IS DISTINCT FROM v.is_current AS is_repaired
FROM (
    SELECT *, coalesce(
        lead(valid_from) OVER (PARTITION BY symbol ORDER BY valid_from, etf_key),
        if(valid_to < valid_from, valid_from, valid_to)
    ) AS ends
    FROM dim_etf
) v
