-- The averages and extremes of the whole feed.
WITH bars AS (${operators/feed_bars})
SELECT symbol, price_date, close_price, moving_avg_7d, moving_avg_30d, week_52_high, week_52_low
FROM (${models/trends_of_bars})
