"""Cross-sectional analytics: leaderboards, market breadth, sectors and momentum.

Date, month and sector groups grow with the number of symbols, so none is sorted in a single task.
They are either aggregated or reduced to their top N before the shuffle, or use distributed ranking.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.prices import (
    is_down_bar,
    percentage,
    price_ratio,
    is_up_bar,
    traded_value,
    integer_divide,
    widen_volume,
)
from barhouse.functions.windows import (
    bar_number,
    by_date,
    by_date_desc,
    cumulative_frame,
)
from barhouse.models.staging import safe_pct_change
from barhouse.models.summary import TRADING_DAYS_PER_YEAR
from barhouse.operators.bars import BAR_KEY
from barhouse.operators.joins import with_group_aggregates
from barhouse.operators.large_groups import with_row_numbers
from barhouse.operators.sessions import compute_session_returns
from barhouse.operators.trailing import with_moving_averages

RETURN_LOOKBACK_DAYS = (30, 91, 365)


def top_movers(bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top gainers, losers and most traded symbols per date, breaking ties by ascending symbol."""
    change = F.col("pct_change")
    turnover = F.col("traded_value")
    change_board = F.when(change > 0, "gainers").when(change < 0, "losers")
    entries = [
        F.struct(
            change_board.alias("board"), F.abs(change).cast("DOUBLE").alias("score")
        ),
        F.struct(
            F.lit("active").alias("board"), turnover.cast("DOUBLE").alias("score")
        ),
    ]
    # Doubles sort faster than wide decimals, so the exact decimal is only used as a tiebreaker.
    exact_score = F.when(F.col("board") == "active", turnover)
    rank_window = Window.partitionBy("price_date", "board").orderBy(
        F.desc("score"), exact_score.desc(), "symbol"
    )
    return (
        bars.withColumns(
            {"pct_change": safe_pct_change(), "traded_value": traded_value()}
        )
        .select(*BAR_KEY, "close_price", change, turnover, F.inline(F.array(*entries)))
        .filter("board IS NOT NULL")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "price_date", "board", "place", "symbol", "close_price", change, turnover
        )
    )


def compute_market_breadth(bars: DataFrame) -> DataFrame:
    """Compute daily advance/decline counts and volumes, and the number of symbols above their 30-bar average."""
    bars_with_avg = with_moving_averages(
        bars.withColumn("position", bar_number()), by_date(), moving_avg_30d=30
    )
    advancers = F.count_if(is_up_bar())
    decliners = F.count_if(is_down_bar())
    daily_totals = bars_with_avg.groupBy("price_date").agg(
        advancers.alias("advancers"),
        decliners.alias("decliners"),
        (F.count("*") - advancers - decliners).alias("unchanged"),
        F.zeroifnull(F.sum(F.when(is_up_bar(), widen_volume()))).alias("up_volume"),
        F.zeroifnull(F.sum(F.when(is_down_bar(), widen_volume()))).alias("down_volume"),
        F.count_if(F.col("close_price") > F.col("moving_avg_30d")).alias(
            "above_avg_30d"
        ),
    )
    # Only one row per date remains, so an unpartitioned window is safe for the running total.
    running_total = F.sum(F.col("advancers") - F.col("decliners")).over(
        cumulative_frame(Window.orderBy("price_date"))
    )
    return daily_totals.select(
        *daily_totals.columns[:-1],
        running_total.alias("advance_decline_line"),
        "above_avg_30d",
    )


def build_performance_rollup(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Roll up symbol and bar counts, win rate and traded value at the month, year, sector and overall levels."""
    aggregations = {
        "bars": F.count("*"),
        "up_days": F.count_if(is_up_bar()),
        "down_days": F.count_if(is_down_bar()),
        "traded_value": F.sum(traded_value()),
    }
    by_month = Window.partitionBy("symbol").orderBy("price_year", "price_month")
    monthly_totals = (
        bars.repartition("symbol")
        .groupBy(
            "symbol",
            F.year("price_date").alias("price_year"),
            F.month("price_date").alias("price_month"),
        )
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .withColumn("year_before", F.lag("price_year").over(by_month))
        .join(watchlist.select("symbol", "sector"), "symbol", "left")
        .fillna({"sector": "Unknown"})
    )

    group_cols = ("sector", "price_year", "price_month")
    level = F.lit(["month", "year", "sector", "all"])[F.bit_count(F.grouping_id())]
    # Count each symbol only in its first month (per year or overall) to avoid a distinct-count shuffle.
    symbol_count = (
        F.when(level == "month", F.count("*"))
        .when(level == "year", F.count_if(~F.equal_null("year_before", "price_year")))
        .otherwise(F.count_if(F.isnull("year_before")))
    )
    totals = monthly_totals.rollup(*group_cols).agg(
        level.alias("level"),
        symbol_count.alias("symbols"),
        *(F.sum(name).alias(name) for name in aggregations),
    )
    win_rate = percentage(F.col("up_days"), F.col("bars")).alias("win_rate_pct")
    return totals.select(
        "level",
        *group_cols,
        "symbols",
        "bars",
        "up_days",
        "down_days",
        win_rate,
        "traded_value",
    )


def build_sector_index(
    bars: DataFrame, watchlist: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Build an equal-weighted index per sector (base 100) by chain-linking each session's mean log return."""
    sector_returns = (
        compute_session_returns(bars, sessions)
        .join(
            watchlist.filter("sector IS NOT NULL").select("symbol", "sector"), "symbol"
        )
        .groupBy("sector", F.col("price_date").alias("session_date"))
        .agg(
            F.count("*").alias("members"),
            F.avg("log_return").alias("mean_return"),
            F.stddev_samp("log_return").alias("dispersion"),
        )
    )
    cumulative_return = F.sum("mean_return").over(
        cumulative_frame(Window.partitionBy("sector").orderBy("session_date"))
    )
    return sector_returns.withColumn("index_level", 100 * F.exp(cumulative_return))


def build_symbol_screener(
    bars: DataFrame, watchlist: DataFrame, as_of: date | None
) -> DataFrame:
    """Return each watchlist symbol's trailing returns, ratio to its 52-week high and sector rank on `as_of`."""
    as_of_col = F.lit(as_of).cast("DATE")

    def close_days_ago(days: int) -> Column:
        return F.max_by(
            "close_price",
            F.when(
                F.col("price_date") <= F.date_sub(as_of_col, days), F.col("price_date")
            ),
        )

    in_last_year = (F.col("recency") <= TRADING_DAYS_PER_YEAR) & (
        F.col("high_price") > 0
    )
    last_close = close_days_ago(0)
    year_high = F.max(F.when(in_last_year, F.col("high_price")))
    metrics = (
        bars.filter(F.col("price_date") <= as_of_col)
        .withColumn("recency", F.row_number().over(by_date_desc()))
        .groupBy("symbol")
        .agg(
            F.max("price_date").alias("last_date"),
            last_close.alias("last_close"),
            *(
                (price_ratio(last_close, close_days_ago(n)) - 1).alias(f"return_{n}d")
                for n in RETURN_LOOKBACK_DAYS
            ),
            price_ratio(last_close, year_high).alias("share_of_high"),
        )
    )

    watchlist_metrics = watchlist.select("symbol", "sector").join(metrics, "symbol")
    ordered = with_row_numbers(
        watchlist_metrics, ["sector"], [F.desc("return_91d"), "symbol"]
    )
    ranked = with_group_aggregates(
        ordered, ["sector", "return_91d"], "symbol", first_of_tie=(F.min, "position")
    )
    rank = F.when(
        F.isnotnull("sector") & F.isnotnull("return_91d"), F.col("first_of_tie")
    )
    return ranked.select(*watchlist_metrics.columns, rank.alias("sector_rank"))


def compute_momentum_quintiles(bars: DataFrame, lookback_months: int = 6) -> DataFrame:
    """Compute the exact median trailing and next-month returns for each monthly momentum quintile."""
    position = F.col("position")
    group_size = F.col("group_rows")
    unpivoted = (
        with_row_numbers(
            _compute_monthly_returns(bars, lookback_months),
            ["month_start"],
            ["momentum", "symbol"],
        )
        .filter(group_size >= 5)
        .withColumn(
            "quintile", (1 + integer_divide(5 * (position - 1), group_size)).cast("INT")
        )
        .unpivot(
            ["month_start", "quintile", "symbol"],
            ["momentum", "forward"],
            "measure",
            "value",
        )
        .filter("value IS NOT NULL")
    )
    # Spark's built-in exact median would collect all of a quintile's values in a single task.
    ordered = with_row_numbers(
        unpivoted, ["month_start", "quintile", "measure"], ["value", "symbol"]
    )
    is_forward = F.col("measure") == "forward"
    is_median_row = (2 * position).between(group_size, group_size + 2)
    return ordered.groupBy("month_start", "quintile").agg(
        F.count_if(~is_forward).alias("symbols"),
        F.count_if(is_forward).alias("followed"),
        F.avg(F.when(is_median_row & ~is_forward, F.col("value"))).alias(
            "median_momentum"
        ),
        F.avg(F.when(is_median_row & is_forward, F.col("value"))).alias(
            "median_forward"
        ),
    )


def _compute_monthly_returns(bars: DataFrame, lookback_months: int) -> DataFrame:
    """Compute `momentum` and next-calendar-month `forward` returns per symbol and month, dropping null momentum."""
    by_month = Window.partitionBy("symbol").orderBy("month_no")

    def close_at_offset(months: int) -> Column:
        return F.max("close").over(by_month.rangeBetween(months, months))

    return (
        bars.repartition("symbol")
        .groupBy("symbol", F.trunc("price_date", "month").alias("month_start"))
        .agg(F.max_by("close_price", "price_date").alias("close"))
        .withColumn("month_no", 12 * F.year("month_start") + F.month("month_start"))
        .select(
            "symbol",
            "month_start",
            (price_ratio("close", close_at_offset(-lookback_months)) - 1).alias(
                "momentum"
            ),
            (price_ratio(close_at_offset(1), "close") - 1).alias("forward"),
        )
        .filter("momentum IS NOT NULL")
    )
