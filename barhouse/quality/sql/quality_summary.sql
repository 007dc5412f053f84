-- The totals of the 14 checks, without the descriptions of the failed ones.
SELECT count(*) AS checks_total, count(*) FILTER (passed) AS checks_passed,
    count(*) FILTER (NOT passed) AS checks_failed,
    coalesce(string_agg(check_id::VARCHAR, ',' ORDER BY check_id) FILTER (NOT passed), '') AS failed_ids
FROM (${quality/quality_full_suite})
