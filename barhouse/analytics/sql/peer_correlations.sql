-- Covariance and correlation of peers, by joining their returns session by session.
WITH steps AS (SELECT * FROM (${operators/session_returns}) JOIN watchlist USING (symbol))
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, industry_id, count(*) AS sessions,
    covar_samp(a.log_return, b.log_return) AS covariance,
    CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
        THEN corr(a.log_return, b.log_return) END AS correlation
FROM steps a JOIN steps b USING (industry_id, session_date)
WHERE a.symbol < b.symbol
GROUP BY 1, 2, 3
HAVING count(*) >= 50
