-- The bars restated for later splits.
SELECT symbol, price_date, count(ratio)::INT AS later_splits, coalesce(product(ratio), 1) AS factor,
    open_price / factor AS adj_open, high_price / factor AS adj_high, low_price / factor AS adj_low,
    close_price / factor AS adj_close, volume * factor AS adj_volume
FROM (${operators/raw_bars})
LEFT JOIN (${history/announced_splits}) ON split_symbol = symbol AND split_date > price_date
GROUP BY symbol, price_date, open_price, high_price, low_price, close_price, volume
