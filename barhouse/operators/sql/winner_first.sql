-- The order of a key's reports, the winner first.
fetched_at DESC NULLS LAST, close_price DESC NULLS LAST, volume DESC NULLS LAST,
open_price DESC NULLS LAST, high_price DESC NULLS LAST, low_price DESC NULLS LAST
