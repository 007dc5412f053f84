-- The differences between each symbol's consecutive snapshots.
WITH snapshots AS (
    SELECT symbol, run_date, price_date, struct_pack(open_price, high_price, low_price, close_price, volume) AS bar
    FROM (${operators/keyed_fetches})
    QUALIFY row_number() OVER (PARTITION BY symbol, run_date, price_date ORDER BY ${operators/winner_first}) = 1
),
steps AS (
    SELECT *, lag(run_date) OVER (PARTITION BY symbol ORDER BY run_date) AS previous_run
    FROM (SELECT DISTINCT symbol, run_date FROM snapshots)
    QUALIFY previous_run IS NOT NULL
),
newer AS (SELECT steps.*, price_date, bar AS new_bar FROM steps JOIN snapshots USING (symbol, run_date)),
older AS (
    SELECT steps.*, price_date, bar AS old_bar
    FROM steps JOIN snapshots ON snapshots.symbol = steps.symbol AND snapshots.run_date = previous_run
)
SELECT symbol, run_date, price_date, previous_run,
    CASE WHEN old_bar IS NULL THEN 'added' WHEN new_bar IS NULL THEN 'dropped' ELSE 'revised' END AS change,
    old_bar.close_price AS old_close, new_bar.close_price AS new_close,
    old_bar.volume AS old_volume, new_bar.volume AS new_volume
FROM newer FULL JOIN older USING (symbol, run_date, previous_run, price_date)
WHERE old_bar IS DISTINCT FROM new_bar
