-- The chain-linked index of each sector.
SELECT sector, session_date, count(*) AS members, avg(log_return) AS mean_return, stddev_samp(log_return) AS dispersion,
    100 * exp(sum(avg(log_return)) OVER (PARTITION BY sector ORDER BY session_date)) AS index_level
FROM (${operators/session_returns}) JOIN watchlist USING (symbol)
WHERE sector IS NOT NULL
GROUP BY sector, session_date
