-- The performance mart.
WITH bars AS (${operators/usable_raw})
${models/performance_of_bars}
