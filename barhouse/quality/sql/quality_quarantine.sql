-- The raw rows that break a row-level check.
SELECT * EXCLUDE (broken), array_to_string(broken, ',') AS failed_checks
FROM (${quality/judged_rows})
WHERE len(broken) > 0
