"""Per-symbol signals: crossovers, breakouts, volume surges, streaks, seasonality and trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.prices import (
    percentage,
    price_ratio,
    is_up_bar,
    divide_and_round,
    widen_volume,
)
from barhouse.functions.windows import (
    bar_number,
    by_date,
    lead_bars,
    lag_bars,
    trailing_sum,
    unchanged_since,
)
from barhouse.models.staging import safe_pct_change, day_of_week, price_direction
from barhouse.models.summary import MOVING_AVERAGE_WINDOWS, TRADING_DAYS_PER_YEAR
from barhouse.operators.bars import BAR_KEY, previous_close_ratio
from barhouse.operators.sessions import join_sessions
from barhouse.operators.trailing import with_moving_averages, with_rolling_extremes

DAYS_PER_YEAR = 365.25


def find_moving_average_crossovers(bars: DataFrame) -> DataFrame:
    """Find bars where the 7-bar average crosses the 30-bar average, with the return to the next crossover.

    Bars are ignored until the longer window is full, and whenever the two averages are equal.
    """
    short_avg = F.col("moving_avg_7d")
    long_avg = F.col("moving_avg_30d")
    crossovers = (
        with_moving_averages(
            bars.withColumn("position", bar_number()),
            by_date(),
            **MOVING_AVERAGE_WINDOWS,
        )
        .filter(
            (F.col("position") >= max(MOVING_AVERAGE_WINDOWS.values()))
            & (short_avg != long_avg)
        )
        .withColumn("side", F.when(short_avg > long_avg, "ABOVE").otherwise("BELOW"))
        .withColumn("side_before", lag_bars("side"))
        .filter("side <> side_before")
    )
    return crossovers.select(
        *BAR_KEY,
        "side",
        "close_price",
        *MOVING_AVERAGE_WINDOWS,
        lead_bars("price_date").alias("next_date"),
        (price_ratio(lead_bars("close_price"), "close_price") - 1).alias(
            "return_to_next"
        ),
    )


def week_52_breakouts(bars: DataFrame) -> DataFrame:
    """Find bars that break the high or low of the previous 251 bars, with that extreme and its latest date."""
    high = F.col("high_price")
    low = F.col("low_price")
    # Negate lows so that both kinds use a rolling max, which breaks ties by latest date.
    kinds = {"HIGH": (high, high), "LOW": (-low, low)}
    candidates, breakouts = {}, []
    for kind, (sort_key, extreme) in kinds.items():
        entry = F.struct(
            sort_key.alias("reach"), "price_date", extreme.alias("extreme")
        )
        candidates[f"{kind}_candidate"] = lag_bars(F.when(extreme.isNotNull(), entry))
        previous_extreme = F.col(kind)
        breakout = F.struct(
            F.lit(kind).alias("kind"),
            extreme.alias("new_extreme"),
            previous_extreme["extreme"].alias("old_extreme"),
            previous_extreme["price_date"].alias("old_date"),
        )
        breakouts.append(F.when(sort_key > previous_extreme["reach"], breakout))

    numbered_bars = bars.withColumns({"position": bar_number(), **candidates})
    rolling_max_cols = {kind: f"{kind}_candidate" for kind in kinds}
    return (
        with_rolling_extremes(
            numbered_bars,
            ["symbol"],
            TRADING_DAYS_PER_YEAR - 1,
            greatest=rolling_max_cols,
            least={},
        )
        .filter(F.col("position") >= TRADING_DAYS_PER_YEAR)
        .select(*BAR_KEY, F.inline(F.array(*breakouts)))
        .filter("kind IS NOT NULL")
    )


def find_volume_surges(
    bars: DataFrame, window_size: int = 30, min_ratio: int = 3
) -> DataFrame:
    """Find bars with at least `min_ratio` times the mean volume of the prior `window_size` bars, and their returns."""
    metrics = bars.select(
        *BAR_KEY,
        "volume",
        bar_number().alias("position"),
        (trailing_sum(widen_volume(), window_size + 1) - F.col("volume")).alias(
            "volume_before"
        ),
        (previous_close_ratio() - 1).alias("day_return"),
        (price_ratio(lead_bars("close_price", 5), "close_price") - 1).alias(
            "return_next_5"
        ),
    )
    avg_volume = F.col("volume_before").cast("DOUBLE") / window_size
    return (
        metrics.filter(
            (F.col("position") > window_size)
            & (widen_volume() * window_size >= F.col("volume_before") * min_ratio)
        )
        .withColumns(
            {"usual_volume": avg_volume, "volume_ratio": F.col("volume") / avg_volume}
        )
        .select(
            *BAR_KEY,
            "volume",
            "usual_volume",
            "volume_ratio",
            "day_return",
            "return_next_5",
        )
    )


def compute_direction_streaks(bars: DataFrame) -> DataFrame:
    """Compute the streak count, longest streak (earliest on ties) and current streak per symbol and direction."""
    streaks = (
        bars.withColumn("price_direction", price_direction())
        .withColumns(
            {
                "start_date": unchanged_since("price_direction"),
                "is_last": lead_bars("price_date").isNull(),
            }
        )
        .groupBy("symbol", "price_direction", "start_date")
        .agg(
            F.count("*").alias("length"),
            F.max("price_date").alias("end_date"),
            F.bool_or("is_last").alias("is_current"),
        )
    )
    longest_streak = F.min(F.struct(-F.col("length"), "start_date", "end_date"))
    return streaks.groupBy("symbol", "price_direction").agg(
        F.count("*").alias("streaks"),
        F.sum("length").alias("bars"),
        F.max("length").alias("longest"),
        longest_streak["start_date"].alias("longest_start"),
        longest_streak["end_date"].alias("longest_end"),
        F.max(F.when(F.col("is_current"), F.col("length")).otherwise(0)).alias(
            "current_length"
        ),
    )


def compute_calendar_seasonality(bars: DataFrame) -> DataFrame:
    """Compute each symbol's win rate, mean change and relative volume by weekday (Sunday is 0) and by month."""
    periods = F.create_map(
        F.lit("weekday"), day_of_week(), F.lit("month"), F.month("price_date")
    )
    # Repartition by symbol before the explode doubles the rows; the groupBy and the window both reuse this shuffle.
    totals = (
        bars.repartition("symbol")
        .withColumn("pct_change", safe_pct_change())
        .select("*", F.explode(periods).alias("kind", "slot"))
        .groupBy("symbol", "kind", "slot")
        .agg(
            F.count("*").alias("bars"),
            F.count_if(is_up_bar()).alias("wins"),
            F.sum("pct_change").alias("change_total"),
            F.nullifzero(F.count("pct_change")).alias("changes"),
            F.sum(F.col("volume").cast("DOUBLE")).alias("shares"),
        )
    )
    overall_window = Window.partitionBy("symbol", "kind")
    overall_avg_volume = F.sum("shares").over(overall_window) / F.sum("bars").over(
        overall_window
    )
    return totals.select(
        "symbol",
        "kind",
        "slot",
        "bars",
        percentage(F.col("wins"), F.col("bars")).alias("win_rate_pct"),
        divide_and_round(F.col("change_total"), F.col("changes"), 18, 4).alias(
            "avg_pct_change"
        ),
        (F.col("shares") / F.col("bars") / overall_avg_volume).alias("relative_volume"),
    )


def fit_price_trends(
    bars: DataFrame, sessions: DataFrame, min_bars: int = 50
) -> DataFrame:
    """Fit a least-squares regression of log close on years per symbol, and compare the last close with the trend."""
    regression_stats = (
        join_sessions(bars, sessions)
        .withColumns(
            {
                "years": F.unix_date("price_date") / DAYS_PER_YEAR,
                "level": F.ln("close_price"),
            }
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("bars"),
            (F.min("close_price") < F.max("close_price")).alias("varies"),
            F.regr_slope("level", "years").alias("slope"),
            F.regr_r2("level", "years").alias("explained"),
            F.avg("level").alias("mean_level"),
            (F.max("years") - F.avg("years")).alias("years_from_mean"),
            F.max_by("close_price", "price_date").alias("last_close"),
        )
    )
    slope = F.when(F.col("varies"), F.col("slope")).otherwise(0.0)
    trend_close = F.exp(F.col("mean_level") + slope * F.col("years_from_mean"))
    return regression_stats.filter(F.col("bars") >= min_bars).select(
        "symbol",
        "bars",
        slope.alias("yearly_slope"),
        F.when(F.col("varies"), F.col("explained")).alias("r_squared"),
        trend_close.alias("trend_close"),
        (F.col("last_close") / trend_close).alias("last_to_trend"),
    )
