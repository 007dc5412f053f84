-- Each symbol against the index over its last 60 shared sessions.
WITH steps AS (${operators/session_returns}),
shared AS (
    SELECT own.symbol, session_date, own.log_return AS y, market.log_return AS x
    FROM steps own JOIN steps market USING (session_date)
    WHERE market.symbol = 'IDXALL' AND own.symbol <> 'IDXALL'
)
SELECT symbol, session_date,
    CASE WHEN min(x) OVER last_60 < max(x) OVER last_60 THEN regr_slope(y, x) OVER last_60 END AS beta,
    CASE WHEN beta IS NOT NULL THEN regr_intercept(y, x) OVER last_60 END AS alpha,
    CASE WHEN beta IS NOT NULL AND min(y) OVER last_60 < max(y) OVER last_60 THEN corr(y, x) OVER last_60 END
        AS correlation
FROM shared
WINDOW last_60 AS (PARTITION BY symbol ORDER BY session_date ROWS 59 PRECEDING)
QUALIFY count(*) OVER last_60 = 60
