"""Strict parsing of JSON text and the numbers, dates and timestamps it contains.

Spark's casts are lenient: they accept `2025` as a date and `12d` as a number. These parsers
validate the format first and return null if it does not match.
"""

from collections.abc import Callable
from itertools import chain
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER = r"-?\d+"
PLAIN_DECIMAL = r"-?\d+(\.\d+)?"
NUMERAL = PLAIN_DECIMAL + r"([eE][+-]?\d{1,3})?"
ISO_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
ISO_TIME = ISO_DAY + r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
ISO_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"

# Spark limits parsed values to 128 MiB, and a parsed value can be a few times the size of its text.
MAX_JSON_BYTES = 1 << 25

# Randomly generated so that input data cannot spoof it.
_SENTINEL = uuid4().hex

# Maps the first four letters of Spark's inferred SQL type to the JSON value kind.
_KIND_BY_TYPE = {
    "DECI": "double",
    "STRI": "string",
    "BIGI": "bigint",
    "DOUB": "double",
    "BOOL": "boolean",
    "VOID": "null",
    "OBJE": "nested",
    "ARRA": "nested",
}


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, evaluating `value` once per row regardless of downstream operations.

    Catalyst inlines an expression into every filter on its column, unless it comes from a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def parse_json_strict(
    text: Column, schema: str, convert: Callable[[Column], Column]
) -> Column:
    """Parse the JSON in `text` as the SQL type `schema` and apply `convert` to the result.

    Returns null unless the text is exactly one complete JSON value. Any part that does not match the
    schema is also null. The text is parsed once, however often `convert` references its argument.
    Unparseable text over `MAX_JSON_BYTES` raises instead, since it may be too large rather than malformed.
    """
    # Spark ignores anything after the first value, so wrap the text in an array with a trailing sentinel.
    # The sentinel is the second element only if the text is exactly one value.
    items = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL}"]'))
    ).try_cast("ARRAY<VARIANT>")
    size_error = F.raise_error(
        F.lit(f"A JSON text of more than {MAX_JSON_BYTES} bytes could not be read.")
    )

    def unwrap(parsed: Column) -> Column:
        is_single_value = (F.array_size(parsed) == 2) & (
            F.get(parsed, 1).cast("STRING") == _SENTINEL
        )
        value = F.transform(F.array(parsed[0].try_cast(schema)), convert)[0]
        return F.when(is_single_value, value).when(
            F.octet_length(text) > MAX_JSON_BYTES, size_error
        )

    return F.transform(F.array(items), unwrap)[0]


def infer_json_kind(variant: Column) -> Column:
    """Classify a variant as bigint, double, string, boolean, nested or null. 77.0 is a double; "77" is a string."""
    kind_by_type = F.create_map(*map(F.lit, chain.from_iterable(_KIND_BY_TYPE.items())))
    return kind_by_type[F.substring(F.schema_of_variant(variant), 1, 4)]


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches the regex `pattern`."""
    return text.rlike(rf"\A{pattern}\z")


def strict_cast(text: Column, pattern: str, sql_type: str) -> Column:
    """Cast the text to `sql_type`, returning null if it does not match `pattern` or the cast fails."""
    return F.when(matches_fully(text, pattern), text).try_cast(sql_type)


def parse_integer(text: Column) -> Column:
    """Parse a numeric string as a BIGINT, or null if fractional or out of range: 77.0 parses, 77.5 does not."""
    decimal_value = strict_cast(text, NUMERAL, "DECIMAL(38,19)")
    return F.when(matches_fully(text, INTEGER), text.try_cast("BIGINT")).when(
        decimal_value % 1 == 0, decimal_value.try_cast("BIGINT")
    )


def parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp as a TIMESTAMP_NTZ in UTC. Input without an offset is assumed to be UTC."""
    instant = strict_cast(text, ISO_TIME + ISO_ZONE, "TIMESTAMP")
    return F.coalesce(strict_cast(text, ISO_TIME, "TIMESTAMP_NTZ"), to_utc_ntz(instant))


def to_utc_ntz(instant: Column) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC, regardless of the session time zone."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01").cast("TIMESTAMP_NTZ")
    )
