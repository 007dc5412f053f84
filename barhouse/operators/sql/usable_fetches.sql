-- The keyed fetches with a positive close and volume.
SELECT * FROM (${operators/keyed_fetches}) WHERE close_price > 0 AND volume > 0
