"""Models that forecast shelf stockouts and item outflow for the week after a cutoff.

Both are trained on earlier cutoffs whose labels were already known at the prediction cutoff. Outcomes after
the prediction cutoff are reported alongside the predictions but never used to make them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitstock.functions.text import null_to_empty
from kitstock.functions.times import DAY, elapsed_units, timestamp_literal
from kitstock.operators.lineage import materialize
from kitstock.plans.shelves import SHELF, UPDATE_ORDER, movements

HORIZON_DAYS = 7

# Number of earlier cutoffs used for training, each one horizon further back.
TRAINING_CUTOFFS = 3

# Lengths, in days, of the lookback windows that are summed into features.
LOOKBACKS = (7, 14, 28)


def stockout_risk(updates: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the ``risk`` of a stockout within the horizon for each shelf in stock at the cutoff."""
    metrics = {
        **_lookback_sums(),
        "stockouts": "count_if({day} < 0 and stock_level <= 0 and previous_level > 0)",
        "restocks": "count_if({day} < 0 and stock_level > previous_level)",
        "peak": "max(if({day} < 0, stock_level, 0))",
        "ran_out": "bool_or({day} >= 0 and stock_level <= 0)",
    }
    shelf_metrics = _aggregate_at_cutoffs(updates, cutoff, SHELF, metrics).filter(
        "last.stock_level > 0"
    )
    max_lookback = max(LOOKBACKS)
    feature_exprs = [
        *_lookback_sums(),
        "last.stock_level",
        "-last.day",
        "stockouts",
        "restocks",
        "peak",
        f"outflow_{max_lookback} / last.stock_level",
        f"least(outflow_{max_lookback} * {HORIZON_DAYS / max_lookback} / last.stock_level, 1)",
    ]
    dataset = materialize(shelf_metrics)
    features = _log_features(feature_exprs)
    train_df = _training_rows(dataset, features, F.expr("double(ran_out)"))
    base_rate = train_df.agg(F.avg("label")).first()[0] or 0.0
    risk = F.lit(base_rate)
    if 0.0 < base_rate < 1.0:
        risk = 1 / (
            1
            + F.exp(
                -_linear_score(
                    LogisticRegression(regParam=0.001, maxIter=25).fit(train_df),
                    features,
                )
            )
        )
    return (
        dataset.filter("cutoff_no = 0")
        .withColumn("risk", risk)
        .selectExpr(
            "last.update_id",
            "last.name",
            "location as location_id",
            "last.stock_level",
            "ran_out",
            "risk",
        )
    )


def outflow_forecast(updates: DataFrame, cutoff: datetime) -> DataFrame:
    """Return a ``forecast`` of outflow within the horizon for each item updated before the cutoff."""
    metrics = {
        **_lookback_sums(),
        "all_outflow": "sum(if({day} < 0, outflow, 0))",
        "all_updates": "count_if({day} < 0)",
        "age": "-min({day})",
        "actual": "sum(if({day} >= 0, outflow, 0))",
    }
    item_metrics = _aggregate_at_cutoffs(
        updates.filter("name != ''"), cutoff, ["item_key"], metrics
    )
    weeks = f"greatest(age, {max(LOOKBACKS)}) / {HORIZON_DAYS}"
    exprs = [
        *_lookback_sums(),
        f"all_outflow / ({weeks})",
        f"all_updates / ({weeks})",
        "last.stock_level",
        "-last.day",
    ]
    dataset = materialize(item_metrics)
    features = _log_features(exprs)
    train_df = _training_rows(dataset, features, F.log1p("actual"))
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    # Fall back to last week's outflow if there is no training data or the label is constant.
    forecast = F.col(f"outflow_{HORIZON_DAYS}")
    if min_label != max_label:
        score = _linear_score(
            LinearRegression(solver="normal", regParam=0.001).fit(train_df), features
        )
        forecast = F.expm1(F.least(F.greatest(score, F.lit(0.0)), F.lit(max_label + 1)))
    return dataset.filter("cutoff_no = 0").select(
        "last.name", "actual", forecast.alias("forecast")
    )


def _aggregate_at_cutoffs(
    updates: DataFrame,
    cutoff: datetime,
    keys: Sequence[str],
    metrics: Mapping[str, str],
) -> DataFrame:
    """Return the ``last`` prior update and the metrics for each key and cutoff that has a prior update.

    ``cutoff_no`` is 0 for the prediction cutoff. In a metric, ``{day}`` is a placeholder for the update's day
    offset from the cutoff: negative before the cutoff and null beyond the horizon.

    All cutoffs are aggregated in one pass and exploded into rows afterwards. Movements are already sorted by
    shelf, so grouping by ``keys`` alone buffers one key at a time; exploding first would need another sort.
    """
    days_after = elapsed_units(timestamp_literal(cutoff), "changed_at", DAY)
    day_offsets = [
        F.col("days_after") + i * HORIZON_DAYS for i in range(TRAINING_CUTOFFS + 1)
    ]
    day_cols = {
        f"day_{i}": F.when(offset < HORIZON_DAYS, offset)
        for i, offset in enumerate(day_offsets)
    }
    events = (
        movements(updates, null_to_empty("name").alias("name"))
        .withColumn("days_after", days_after)
        .filter(F.col("days_after") < HORIZON_DAYS)
        .withColumns(day_cols)
    )
    by_key = events.groupBy(*keys).agg(
        F.array(*[_cutoff_aggregates(c, metrics) for c in day_cols]).alias("cutoffs")
    )
    exploded = by_key.select(
        *keys, F.posexplode("cutoffs").alias("cutoff_no", "figures")
    )
    return exploded.select(*keys, "cutoff_no", "figures.*").filter("last is not null")


def _cutoff_aggregates(day_col: str, metrics: Mapping[str, str]) -> Column:
    """Build a struct of the ``last`` update and the metrics for the cutoff that ``day_col`` is relative to."""
    update = F.struct(*UPDATE_ORDER, "name", "stock_level", F.col(day_col).alias("day"))
    aggs = [
        F.expr(template.format(day=day_col)).alias(name)
        for name, template in metrics.items()
    ]
    return F.struct(F.max(F.when(F.col(day_col) < 0, update)).alias("last"), *aggs)


def _lookback_sums() -> dict[str, str]:
    return {
        f"{name}_{days}": f"sum(if({{day}} between -{days} and -1, {expr}, 0))"
        for days in LOOKBACKS
        for name, expr in (("outflow", "outflow"), ("updates", "1"))
    }


def _log_features(exprs: list[str]) -> list[Column]:
    """Clip features at 0 and log-transform them to dampen outliers such as 100x data entry errors."""
    return [F.expr(f"log1p(greatest({expr}, 0))") for expr in exprs]


def _training_rows(df: DataFrame, features: list[Column], label: Column) -> DataFrame:
    vector = array_to_vector(F.array(*features))
    return df.filter("cutoff_no > 0").select(
        vector.alias("features"), label.alias("label")
    )


def _linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: list[Column]
) -> Column:
    """Return the model's linear score as a column expression.

    ``model.transform`` would serialize the training summary and the session it references, which fails once
    any job has used an ``Observation``.
    """
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return sum(terms, start=F.lit(model.intercept))
