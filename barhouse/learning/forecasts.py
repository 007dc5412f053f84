"""Forecasts of a bar's direction, volume and forward volatility.

Each model is shared across symbols, so features are relative to a symbol's own recent level. They
are clipped because decimal point errors and unadjusted splits would otherwise dominate the fit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.prices import clip, is_up_bar
from barhouse.functions.windows import (
    bar_number,
    by_date,
    lead_bars,
    lag_bars,
    trailing_sum,
)
from barhouse.learning.training import Forecast, fit_least_squares, fit_logistic
from barhouse.operators.bars import BAR_KEY, log_return

# Number of earlier bars a symbol needs before a bar is used as an example.
WARM_UP_BARS = 30
MOVE_HORIZON_BARS = 10

_WEEKDAYS = {"monday": 0, "tuesday": 1, "thursday": 3, "friday": 4}
_VOLUME_WINDOWS = (1, 2, 5, 10)
_MOVE_WINDOWS = (3, 10, 30, 120)
_MAX_ORDINARY_MOVE = 0.12
_MOVE_EPSILON = 0.0005
_MAX_RELATIVE_CHANGE = 3.0
_MAX_LOG_ODDS = 10.0

# Maximum absolute log ratio of a value to the symbol's recent level, for examples and forecasts respectively.
_MAX_LIFT = 1.5
_MAX_FORECAST_LIFT = 3.0


def direction_examples(bars: DataFrame) -> DataFrame:
    """Build examples labelled by whether the bar closed above its open.

    The features are the previous bar's direction, its change relative to the symbol's mean absolute
    change, and the share of recent flat bars, since those count as negatives. All features have low
    cardinality, which keeps fitting cheap.
    """
    direction = F.signum(F.col("close_price") - F.col("open_price"))
    change = clip(F.ln("close_price") - F.ln("open_price"), _MAX_ORDINARY_MOVE)
    lagged = bars.select(
        *BAR_KEY,
        is_up_bar().eqNullSafe(True).alias("is_up"),
        bar_number().alias("position"),
        F.zeroifnull(lag_bars(direction)).alias("last_direction"),
        F.zeroifnull(lag_bars(change)).alias("last_change"),
    )
    rolling_stats = {
        "usual_change": _mean_since_second_bar(F.abs("last_change"), WARM_UP_BARS)
        + _MOVE_EPSILON,
        "flat_share": _mean_since_second_bar(
            (F.col("last_direction") == 0).cast("INT"), WARM_UP_BARS
        ),
    }
    relative_change = clip(
        F.col("last_change") / F.col("usual_change"), _MAX_RELATIVE_CHANGE
    )
    return (
        lagged.withColumns(rolling_stats)
        .filter(F.col("position") > WARM_UP_BARS)
        .withColumn("relative_change", F.rint(10 * relative_change) / 10)
        .withColumns(
            {"label": F.col("is_up").cast("DOUBLE"), "known_on": F.col("price_date")}
        )
    )


def volume_examples(bars: DataFrame) -> DataFrame:
    """Build examples labelled with log volume relative to its mean over the previous 30 bars.

    The features are shorter rolling means and the one-hot encoded weekday.
    """
    prev_log_volume = F.col("last")
    level = F.col("level")
    lagged = bars.withColumns(
        {"position": bar_number(), "last": F.zeroifnull(lag_bars(F.ln("volume")))}
    )
    rolling_means = {
        f"mean_{span}": _mean_since_second_bar(prev_log_volume, span)
        for span in _VOLUME_WINDOWS
    }
    with_means = lagged.withColumns(
        {
            "level": _mean_since_second_bar(prev_log_volume, WARM_UP_BARS),
            **rolling_means,
        }
    )
    return with_means.filter(F.col("position") > WARM_UP_BARS).select(
        *BAR_KEY,
        "volume",
        prev_log_volume,
        level,
        clip(F.ln("volume") - level, _MAX_LIFT).alias("label"),
        F.col("price_date").alias("known_on"),
        *(
            clip(F.col(f"mean_{span}") - level, _MAX_LIFT).alias(f"lift_{span}")
            for span in _VOLUME_WINDOWS
        ),
        *(
            (F.weekday("price_date") == index).cast("DOUBLE").alias(weekday)
            for weekday, index in _WEEKDAYS.items()
        ),
    )


def move_examples(bars: DataFrame) -> DataFrame:
    """Build examples labelled with the next ten bars' mean absolute log return, with its trailing means as features."""
    with_moves = bars.withColumns(
        {"position": bar_number(), "move": F.zeroifnull(F.abs(log_return()))}
    )
    clipped_move = F.least("move", F.lit(_MAX_ORDINARY_MOVE))
    with_means = with_moves.select(
        *BAR_KEY,
        "position",
        F.avg("move")
        .over(by_date().rowsBetween(1, MOVE_HORIZON_BARS))
        .alias("realised_move"),
        lead_bars("price_date", MOVE_HORIZON_BARS).alias("known_on"),
        _mean_since_second_bar(F.col("move"), MOVE_HORIZON_BARS).alias("recent_move"),
        *(
            _log_move(_mean_since_second_bar(clipped_move, span)).alias(
                f"log_mean_{span}"
            )
            for span in _MOVE_WINDOWS
        ),
    )
    label = clip(_log_move(F.col("realised_move")) - F.col("log_mean_30"), _MAX_LIFT)
    return with_means.filter(
        (F.col("position") > WARM_UP_BARS) & F.isnotnull("known_on")
    ).withColumn("label", label)


def _mean_since_second_bar(value: Column, span: int) -> Column:
    """Return the rolling mean over `span` bars, excluding a symbol's first bar, where `value` must be zero-filled."""
    return trailing_sum(value, span) / F.greatest(
        F.least(F.col("position") - 1, F.lit(span)), F.lit(1)
    )


def _log_move(move: Column) -> Column:
    return F.ln(move + _MOVE_EPSILON)


def _forecast_move(lift: Column) -> Column:
    move = F.exp(F.col("log_mean_30") + clip(lift, _MAX_FORECAST_LIFT)) - _MOVE_EPSILON
    return F.greatest(move, F.lit(0.0))


def _log_loss(up_chance: Column) -> Column:
    return -F.ln(
        F.greatest(
            F.when(F.col("is_up"), up_chance).otherwise(1 - up_chance), F.lit(1e-15)
        )
    )


DIRECTION = Forecast(
    name="direction",
    examples=direction_examples,
    features=("last_direction", "relative_change", "flat_share"),
    fit=fit_logistic,
    outcome="is_up",
    output="up_probability",
    prediction=lambda log_odds: 1 / (1 + F.exp(-clip(log_odds, _MAX_LOG_ODDS))),
    loss=_log_loss,
    baselines={"training_share": "mean_label"},
)

VOLUME = Forecast(
    name="volume",
    examples=volume_examples,
    features=(*(f"lift_{span}" for span in _VOLUME_WINDOWS), *_WEEKDAYS),
    fit=fit_least_squares,
    outcome="volume",
    output="forecast_volume",
    prediction=lambda lift: F.exp(F.col("level") + clip(lift, _MAX_FORECAST_LIFT)),
    loss=lambda predicted: F.abs(F.ln(predicted / F.col("volume"))),
    baselines={"previous_volume": "exp(last)", "geometric_mean_30": "exp(level)"},
)

# Fitting in log space targets the median move, which minimises absolute error.
VOLATILITY = Forecast(
    name="volatility",
    examples=move_examples,
    features=tuple(f"log_mean_{span}" for span in _MOVE_WINDOWS),
    fit=fit_least_squares,
    outcome="realised_move",
    output="forecast_move",
    prediction=_forecast_move,
    loss=lambda predicted: F.abs(predicted - F.col("realised_move")),
    baselines={"last_10_bars": "recent_move"},
)
