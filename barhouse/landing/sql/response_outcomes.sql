-- What became of every call.
WITH series AS (
    SELECT response_id, count(*) AS entries, bool_and(usable) AS usable
    FROM (${landing/response_entries})
    GROUP BY response_id
),
judged AS (
    SELECT *,
        CASE
            WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'not_object'
            WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
            WHEN entries IS NULL THEN 'no_series'
            WHEN usable THEN 'ok'
            ELSE 'bad_entry'
        END AS outcome
    FROM (SELECT DISTINCT * FROM api_responses) LEFT JOIN series USING (response_id)
)
SELECT response_id, run_date, symbol, outcome, coalesce(entries, 0) AS entries,
    outcome = 'ok' AND row_number() OVER (
        PARTITION BY run_date, symbol, outcome ORDER BY fetched_at DESC, response_id DESC
    ) = 1 AS used,
    NOT bool_or(outcome = 'ok') OVER (PARTITION BY run_date, symbol) AS symbol_skipped
FROM judged
