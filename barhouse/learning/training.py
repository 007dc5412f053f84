"""Forecast model lifecycle: train on historical bars, save the model, score later bars and report error metrics."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.operators.bars import BAR_KEY
from barhouse.storage.scratch import materialise
from barhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LinearModel:
    """Saved parameters of a fitted model. Classifiers also store `mean_label`, the share of positive examples."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)
    mean_label: float | None = None

    def score(self) -> Column:
        """Return the linear predictor as an expression over the feature columns."""
        return sum(
            (weight * F.col(feature) for feature, weight in self.weights.items()),
            F.lit(self.intercept),
        )


@dataclass(frozen=True)
class Forecast:
    """Specification of a linear model that forecasts a per-bar target.

    `examples` transforms bars into rows with the `features`, the training `label`, the actual
    `outcome` and `known_on`, the date the label becomes available. `prediction` converts the model's
    score into the `output` column. `loss` computes the per-row error of a prediction. It is also
    applied to the `baselines`, which are SQL expressions over the examples and the model's `mean_label`.
    """

    name: str
    examples: Callable[[DataFrame], DataFrame]
    features: Sequence[str]
    fit: Callable[[DataFrame, Sequence[str]], LinearModel]
    outcome: str
    output: str
    prediction: Callable[[Column], Column]
    loss: Callable[[Column], Column]
    baselines: dict[str, str]


def fit_least_squares(examples: DataFrame, features: Sequence[str]) -> LinearModel:
    """Fit a linear regression using the normal equations. A small ridge penalty guards against constant features."""
    if examples.isEmpty():
        return LinearModel()
    model = LinearRegression(solver="normal", regParam=1e-5).fit(
        _with_feature_vector(examples, features)
    )
    return LinearModel(
        model.intercept,
        dict(zip(features, model.coefficients.toArray().tolist(), strict=True)),
    )


def fit_logistic(examples: DataFrame, features: Sequence[str]) -> LinearModel:
    """Fit a logistic regression.

    Identical examples are aggregated into one weighted row, so iterations are cheap with discrete features.
    """
    weighted = materialise(examples.groupBy("label", *features).count())
    positive_rate = weighted.agg(
        F.sum(F.col("label") * F.col("count")) / F.sum("count")
    ).first()[0]
    if positive_rate in (None, 0, 1):
        return LinearModel(mean_label=positive_rate)
    model = LogisticRegression(weightCol="count", regParam=1e-3, maxIter=30).fit(
        _with_feature_vector(weighted, features)
    )
    return LinearModel(
        model.intercept,
        dict(zip(features, model.coefficients.toArray().tolist(), strict=True)),
        positive_rate,
    )


def train_and_score(
    warehouse: Warehouse, forecast: Forecast, bars: DataFrame, cutoff: date
) -> DataFrame:
    """Train on labels known before `cutoff`, and return the saved model's forecasts for bars on or after it."""
    examples = materialise(forecast.examples(bars))
    train(warehouse, forecast, examples.filter(F.col("known_on") < cutoff))
    scored = score(warehouse, forecast, examples.filter(F.col("price_date") >= cutoff))
    report_errors(warehouse, forecast, scored)
    return scored.select(*BAR_KEY, forecast.outcome, forecast.output)


def train(warehouse: Warehouse, forecast: Forecast, examples: DataFrame) -> None:
    """Fit the model and save it as a new version. Without usable training data, the model always scores 0."""
    warehouse.document(f"models/{forecast.name}").save(
        asdict(forecast.fit(examples, forecast.features))
    )


def score(warehouse: Warehouse, forecast: Forecast, examples: DataFrame) -> DataFrame:
    """Add predictions from the latest saved model. Scoring is a column expression, so it needs no shuffle."""
    model_params = warehouse.document(f"models/{forecast.name}").load()
    if not model_params:
        raise FileNotFoundError(f"The model {forecast.name} has not been trained.")
    model = LinearModel(**model_params)
    mean_label = F.lit(model.mean_label).cast("DOUBLE")
    return examples.withColumns(
        {forecast.output: forecast.prediction(model.score()), "mean_label": mean_label}
    )


def report_errors(warehouse: Warehouse, forecast: Forecast, scored: DataFrame) -> dict:
    """Save, log and return the mean loss of the model and of each baseline."""
    prediction_exprs = {"model": forecast.output} | forecast.baselines
    losses = [
        F.avg(forecast.loss(F.expr(expr))).alias(name)
        for name, expr in prediction_exprs.items()
    ]
    metrics = scored.agg(F.count("*").alias("rows"), *losses).first().asDict()
    warehouse.document(f"reports/{forecast.name}").save(metrics)
    log.info("Errors of %s: %s", forecast.name, metrics)
    return metrics


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*features)))
