-- The performance mart, rebuilt in full from both tables.
WITH bars AS (${operators/merged_bars})
${models/performance_of_bars}
