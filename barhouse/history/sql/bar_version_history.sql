-- Every reported version of each bar.
WITH observations AS (
    SELECT *, struct_pack(open_price, high_price, low_price, close_price, volume) AS bar
    FROM (${operators/keyed_fetches})
    QUALIFY row_number() OVER (PARTITION BY symbol, price_date, fetched_at ORDER BY ${operators/winner_first}) = 1
),
marked AS (
    SELECT *, bar IS DISTINCT FROM lag(bar) OVER (PARTITION BY symbol, price_date ORDER BY fetched_at) AS changed
    FROM observations
),
numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY symbol, price_date ORDER BY fetched_at))::INT AS version FROM marked
)
SELECT symbol, price_date, version, open_price, high_price, low_price, close_price, volume,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY symbol, price_date ORDER BY version) AS valid_to,
    valid_to IS NULL AS is_current, count(*) AS observations
FROM numbered
GROUP BY symbol, price_date, version, open_price, high_price, low_price, close_price, volume
