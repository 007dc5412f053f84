-- The bars of every usable response.
SELECT response_id, date_text, run_date, symbol, open_text::DOUBLE AS open_price, high_text::DOUBLE AS high_price,
    low_text::DOUBLE AS low_price, close_text::DOUBLE AS close_price, volume_text::BIGINT AS volume, fetched_at
FROM (${landing/response_entries})
WHERE usable
