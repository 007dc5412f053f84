-- Advancing and declining symbols of each date.
WITH bars AS (${operators/raw_bars})
SELECT price_date, count(*) FILTER (close_price > open_price) AS advancers,
    count(*) FILTER (close_price < open_price) AS decliners, count(*) - advancers - decliners AS unchanged,
    coalesce(sum(volume) FILTER (close_price > open_price), 0)::DECIMAL(38, 0) AS up_volume,
    coalesce(sum(volume) FILTER (close_price < open_price), 0)::DECIMAL(38, 0) AS down_volume,
    (sum(advancers - decliners) OVER (ORDER BY price_date))::BIGINT AS advance_decline_line,
    count(*) FILTER (close_price > moving_avg_30d) AS above_avg_30d
FROM (${models/trends_of_bars})
GROUP BY price_date
