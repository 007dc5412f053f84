"""Data quality check definitions, grouped into the full suite and the daily quality gate suite."""

from dataclasses import dataclass

from pyspark.sql import Column

from barhouse.operators.bars import is_not_true

# Validation thresholds.
MIN_CLOSE = "0.01"
MAX_CLOSE = "10000"
VOLUME_LIMIT = 10_000_000_000
MIN_ROWS_PER_SYMBOL = 50
MIN_SYMBOLS = 3


@dataclass(frozen=True)
class RowCheck:
    """A SQL predicate that every row must satisfy. Rows with a null operand fail the check."""

    name: str
    description: str
    holds: str

    def broken(self) -> Column:
        """Return a boolean column that is true for rows that violate the check."""
        return is_not_true(self.holds)


@dataclass(frozen=True)
class TableCheck:
    """A table-level check, defined as SQL aggregates over a profile with one row per symbol.

    The check passes if `violations` is zero and `requires` is true. The profile has the columns `symbol`,
    `row_count`, `distinct_days` and `dated`. The full report adds `untraded_rows` and `future_rows`,
    plus `expected` and `zero_volume_ok` from the watchlist.
    """

    description: str
    violations: str
    requires: str = "true"


CheckSuite = dict[int, RowCheck | TableCheck]

HAS_SYMBOL = RowCheck("has_symbol", "Every row names a symbol", "symbol IS NOT NULL")
HAS_DATE = RowCheck("has_date", "Every row is dated", "price_date IS NOT NULL")
CLOSE_POSITIVE = RowCheck("close_positive", "Closes are positive", "close_price > 0")
OPEN_POSITIVE = RowCheck("open_positive", "Opens are positive", "open_price > 0")
HIGH_GE_LOW = RowCheck(
    "high_covers_low", "No high lies below its low", "high_price >= low_price"
)
HIGH_GE_CLOSE = RowCheck(
    "high_covers_close", "No close lies above its high", "high_price >= close_price"
)
LOW_LE_CLOSE = RowCheck(
    "low_covers_close", "No close lies below its low", "low_price <= close_price"
)
CLOSE_IN_RANGE = RowCheck(
    "close_believable",
    f"Closes lie from {MIN_CLOSE} to {MAX_CLOSE}",
    f"close_price BETWEEN {MIN_CLOSE} AND {MAX_CLOSE}",
)
VOLUME_BELOW_LIMIT = RowCheck(
    "volume_believable",
    f"Volumes stay under {VOLUME_LIMIT:,}",
    f"volume < {VOLUME_LIMIT}",
)

SHORT_HISTORY_CONDITION = (
    f"symbol IS NOT NULL AND row_count BETWEEN 1 AND {MIN_ROWS_PER_SYMBOL - 1}"
)

NO_UNEXPECTED_ZERO_VOLUME = TableCheck(
    "Only exempt listings have days without volume",
    "sum(IF(zero_volume_ok, 0, untraded_rows))",
)
SYMBOLS_MATCH_WATCHLIST = TableCheck(
    "The symbols are those of the watchlist", "count_if(row_count = 0 OR NOT expected)"
)
NO_FUTURE_DATES = TableCheck(
    "There are dates, and none lies ahead", "sum(future_rows)", "count_if(dated) > 0"
)
KEYS_UNIQUE = TableCheck("A symbol has one row a day", "sum(row_count - distinct_days)")
HAS_MIN_HISTORY = TableCheck(
    f"There are symbols, each with {MIN_ROWS_PER_SYMBOL} rows or more",
    f"count_if({SHORT_HISTORY_CONDITION})",
    "count_if(symbol IS NOT NULL AND row_count > 0) > 0",
)
HAS_MIN_SYMBOLS = TableCheck(
    f"{MIN_SYMBOLS} or more symbols arrived",
    f"greatest({MIN_SYMBOLS} - count_if(row_count > 0), 0)",
)

FULL_SUITE: CheckSuite = {
    1: HAS_SYMBOL,
    2: HAS_DATE,
    3: CLOSE_POSITIVE,
    4: HIGH_GE_LOW,
    5: NO_UNEXPECTED_ZERO_VOLUME,
    6: OPEN_POSITIVE,
    7: SYMBOLS_MATCH_WATCHLIST,
    8: NO_FUTURE_DATES,
    9: CLOSE_IN_RANGE,
    10: HIGH_GE_CLOSE,
    11: LOW_LE_CLOSE,
    12: KEYS_UNIQUE,
    13: HAS_MIN_HISTORY,
    14: VOLUME_BELOW_LIMIT,
}

# Quality gate for the daily run. Coverage checks are lenient because the API quota often runs out
# before the whole watchlist is fetched.
GATE_SUITE: CheckSuite = {
    1: HAS_SYMBOL,
    2: HAS_DATE,
    3: CLOSE_POSITIVE,
    4: HIGH_GE_LOW,
    5: OPEN_POSITIVE,
    6: HAS_MIN_SYMBOLS,
    7: KEYS_UNIQUE,
    8: CLOSE_IN_RANGE,
}


def get_row_checks(suite: CheckSuite) -> dict[int, RowCheck]:
    """Return the suite's row-level checks, keyed by check ID."""
    return {
        check_id: check
        for check_id, check in suite.items()
        if isinstance(check, RowCheck)
    }
