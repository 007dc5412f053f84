-- Percent change to two places, rounded half away from zero in whole numbers.
(sign(close_price - open_price) * sign(open_price)
    * ((20000 * abs((close_price - open_price) * 10000)::HUGEINT + abs(open_price * 10000)::HUGEINT)
        // nullif(2 * abs(open_price * 10000)::HUGEINT, 0)))::DECIMAL(16, 0) * 0.01
