-- The performance mart of the whole feed.
WITH bars AS (${operators/feed_bars})
${models/performance_of_bars}
