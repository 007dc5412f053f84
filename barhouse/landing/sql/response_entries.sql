-- Every entry of each response that has a series, with whether all of that response's entries are numerals.
WITH documents AS (
    SELECT DISTINCT response_id, run_date, symbol, fetched_at,
        CASE WHEN json_valid(body) THEN body::JSON -> '$."Time Series (Daily)"' END AS series
    FROM api_responses
),
entries AS (
    SELECT * EXCLUDE (series), unnest(map_entries(series::MAP(VARCHAR, JSON))) AS entry
    FROM documents
    WHERE json_type(series) = 'OBJECT'
),
texts AS (
    SELECT * EXCLUDE (entry), entry.key AS date_text,
        entry.value ->> '$."1. open"' AS open_text, entry.value ->> '$."2. high"' AS high_text,
        entry.value ->> '$."3. low"' AS low_text, entry.value ->> '$."4. close"' AS close_text,
        entry.value ->> '$."5. volume"' AS volume_text
    FROM entries
)
SELECT *, bool_and(coalesce(
    regexp_full_match(open_text || ' ' || high_text || ' ' || low_text || ' ' || close_text || ' ' || volume_text,
        '(-?\d+(\.\d+)? ){4}-?\d+')
    AND try_cast(volume_text AS BIGINT) IS NOT NULL, false)) OVER (PARTITION BY response_id) AS usable
FROM texts
