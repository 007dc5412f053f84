-- The three entries with the greatest keys of each response.
SELECT response_id, (row_number() OVER (PARTITION BY response_id ORDER BY date_text DESC))::INT AS position,
    symbol, date_text, open_text, high_text, low_text, close_text, volume_text
FROM (${landing/response_entries})
QUALIFY position <= 3
