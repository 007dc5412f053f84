-- The merged history against the bars of the raw table.
SELECT merged.*,
    CASE
        WHEN old.symbol IS NULL THEN 'inserted'
        WHEN (old.open_price, old.high_price, old.low_price, old.close_price, old.volume) IS DISTINCT FROM
            (merged.open_price, merged.high_price, merged.low_price, merged.close_price, merged.volume) THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM (${operators/merged_bars}) merged
LEFT JOIN (${operators/raw_bars}) old ON old.symbol = merged.symbol AND old.price_date = merged.price_date
