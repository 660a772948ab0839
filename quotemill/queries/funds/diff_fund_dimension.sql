SELECT symbol,
       CASE WHEN current_key IS NULL THEN 'NEW'
            WHEN changed = '' THEN 'UNCHANGED' ELSE 'UPDATED' END
           AS change_type,
       current_key,
       CASE WHEN change_type = 'UPDATED' THEN changed END AS changed_columns
FROM (
    SELECT symbol, d.etf_key AS current_key,
           concat_ws(',',
               CASE WHEN m.etf_name IS DISTINCT FROM d.etf_name THEN 'etf_name' END,
               CASE WHEN m.category IS DISTINCT FROM d.category THEN 'category' END,
               CASE WHEN m.index_tracked IS DISTINCT FROM d.index_tracked THEN 'index_tracked' END,
               CASE WHEN m.currency IS DISTINCT FROM d.currency THEN 'currency' END) AS changed
    FROM etf_metadata m LEFT JOIN {current_funds} d USING (symbol)
)
