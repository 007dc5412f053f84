-- The valid splits, one per symbol and date.
SELECT upper(trim(symbol, ' ')) AS split_symbol, split_date, new_shares / old_shares AS ratio
FROM share_splits
WHERE split_date IS NOT NULL AND new_shares > 0 AND old_shares > 0
QUALIFY row_number() OVER (PARTITION BY split_symbol, split_date ORDER BY new_shares DESC, old_shares DESC) = 1
