-- The bars of the latest usable response of each run and symbol.
SELECT run_date, symbol, date_text, open_price, high_price, low_price, close_price, volume, fetched_at
FROM (${streaming/stream_ingest_responses})
QUALIFY rank() OVER (PARTITION BY run_date, symbol ORDER BY fetched_at DESC, response_id DESC) = 1
