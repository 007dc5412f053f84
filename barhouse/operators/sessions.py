"""Trading calendar joins and session-to-session returns.

The calendar has at most one row per day, regardless of the number of symbols. A century of sessions
takes under a megabyte, so it is broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.windows import lag_bars
from barhouse.operators.bars import log_return


def number_sessions(
    sessions_df: DataFrame,
    date_column: str = "price_date",
    number_column: str = "session_no",
) -> DataFrame:
    """Number the trading sessions from 0 and return them with the given column names and a broadcast hint."""
    return F.broadcast(
        _collect_sorted_sessions(sessions_df).select(
            F.posexplode("days").alias(number_column, date_column)
        )
    )


def join_sessions(df: DataFrame, sessions_df: DataFrame) -> DataFrame:
    """Keep rows dated on a trading session and add their `session_no`."""
    return df.join(number_sessions(sessions_df), "price_date")


def compute_session_returns(bars_df: DataFrame, sessions_df: DataFrame) -> DataFrame:
    """Add the one-session `log_return`, keeping only bars whose symbol has a bar in the preceding session."""
    return_columns = {
        "step": F.col("session_no") - lag_bars("session_no"),
        "log_return": log_return(),
    }
    return (
        join_sessions(bars_df, sessions_df)
        .withColumns(return_columns)
        .filter("step = 1")
        .drop("step")
    )


def with_sessions_elapsed(
    df: DataFrame, sessions_df: DataFrame, **date_exprs: Column
) -> DataFrame:
    """Add one column per keyword argument, counting the trading sessions up to and including its date."""
    numbered_df = _collect_sorted_sessions(sessions_df).select(
        "days", F.posexplode("days").alias("session_no", "session_date")
    )
    elapsed = F.col("session_no") + 1
    day_before_next_session = F.coalesce(
        F.date_sub(F.get("days", elapsed), 1), "session_date"
    )
    calendar_df = numbered_df.select(
        F.explode(F.sequence("session_date", day_before_next_session)).alias(
            "calendar_day"
        ),
        elapsed.alias("elapsed"),
    )

    df = df.withColumn("last_session", sessions_df.agg(F.max("session_date")).scalar())
    for name, date_expr in date_exprs.items():
        joined_df = df.join(
            F.broadcast(calendar_df),
            F.col("calendar_day") == F.least(date_expr, "last_session"),
            "left",
        )
        session_count = F.when(
            date_expr.isNotNull(), F.zeroifnull("elapsed").cast("BIGINT")
        )
        df = joined_df.withColumn(name, session_count).drop("calendar_day", "elapsed")
    return df.drop("last_session")


def _collect_sorted_sessions(sessions_df: DataFrame) -> DataFrame:
    return sessions_df.agg(F.sort_array(F.collect_set("session_date")).alias("days"))
