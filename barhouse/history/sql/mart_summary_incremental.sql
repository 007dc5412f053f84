-- The rows of a full rebuild of the summary that the old summary lacks.
WITH old AS (
    WITH bars AS (${operators/raw_bars})
    SELECT * EXCLUDE (fetched_at, age, close_ticks, open_ticks) FROM (${models/trends_of_bars})
),
rebuilt AS (
    WITH bars AS (${operators/merged_bars})
    SELECT * EXCLUDE (fetched_at, age) FROM (${models/trends_of_bars})
)
SELECT changed.*, CASE WHEN old.symbol IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM (FROM rebuilt EXCEPT FROM old) changed
LEFT JOIN old ON old.symbol = changed.symbol AND old.price_date = changed.price_date
