"""Impute electric range and clean-fuel eligibility for vehicles that were not assessed.

Both depend on the kind of vehicle, so each model is a lookup table keyed by the four
`FEATURE_COLUMNS`. Combinations with few training examples fall back to progressively coarser
groups. Labelled rows whose id is divisible by five form the holdout set, used only by `holdout_errors`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugbook.operators.joins import null_safe_join, lookup_join
from plugbook.operators.ranking import count_by
from plugbook.schema import QUALIFIES, RANGE_TOO_SHORT, MAKE_MODEL_KEY, VEHICLE_ID
from plugbook.workspace import checkpoint

VEHICLE_TYPE = "electric_vehicle_type"
FEATURE_COLUMNS = (*MAKE_MODEL_KEY, "model_year", VEHICLE_TYPE)
HOLDOUT_MODULUS = 5
# With fewer examples than this, one mistyped range could become the median.
MIN_EXAMPLES = 3
# (grouping columns, prior weight), coarsest first. The weight is the previous estimate's pseudo-count, in vehicles.
ELIGIBILITY_GROUPS = (
    ((VEHICLE_TYPE,), 2.0),
    (MAKE_MODEL_KEY, 0.5),
    ((*MAKE_MODEL_KEY, VEHICLE_TYPE), 2.0),
    (FEATURE_COLUMNS, 2.0),
)


def known_range_miles() -> Column:
    """Return the electric range in miles, or null if it was not assessed."""
    return F.when(F.col("electric_range") > 0, F.col("electric_range"))


def eligibility_label() -> Column:
    """Return 1 if the vehicle qualifies, 0 if its range is too short, and null otherwise."""
    return F.when(F.col("cafv_eligibility") == QUALIFIES, 1).when(
        F.col("cafv_eligibility") == RANGE_TOO_SHORT, 0
    )


def is_held_out() -> Column:
    return (F.col(VEHICLE_ID) % HOLDOUT_MODULUS).eqNullSafe(0)


def predict_range(vehicles: DataFrame) -> DataFrame:
    """Return the `predicted_range` and `unassessed_cars` count for each feature combination.

    The prediction is a median, which is robust to mistyped ranges and minimises absolute error. It
    uses the first of these groups with enough examples: the exact combination, its most recent
    earlier model year, its model and type, its model, its type, all vehicles.
    """
    combinations, training_df = _prepare_training_data(
        vehicles, known_range_miles(), "unassessed_cars"
    )
    median = F.percentile("label", 0.5, F.col("cars"))
    median_if_enough_examples = F.when(F.sum("cars") >= MIN_EXAMPLES, median)
    estimates = {
        "own": (FEATURE_COLUMNS, median_if_enough_examples),
        "of_model_and_type": (
            (*MAKE_MODEL_KEY, VEHICLE_TYPE),
            median_if_enough_examples,
        ),
        "of_model": (MAKE_MODEL_KEY, median),
        "of_type": ((VEHICLE_TYPE,), median),
    }
    for name, (group_cols, estimate) in estimates.items():
        combinations = _with_group_totals(
            combinations, training_df, group_cols, estimate.alias(name)
        )

    model_year_window = Window.partitionBy(*MAKE_MODEL_KEY, VEHICLE_TYPE).orderBy(
        "model_year"
    )
    forward_filled = F.last(
        F.when(F.col("model_year").isNotNull(), F.col("own")), ignorenulls=True
    ).over(model_year_window)
    global_median = training_df.agg(median).scalar()
    prediction = F.coalesce(
        "own", forward_filled, "of_model_and_type", "of_model", "of_type", global_median
    )
    return combinations.select(
        *FEATURE_COLUMNS, "unassessed_cars", prediction.alias("predicted_range")
    )


def predict_eligibility(vehicles: DataFrame) -> DataFrame:
    """Return the eligibility `probability` and `unlabelled_cars` count for each feature combination.

    Starting from the global eligibility rate, each level of `ELIGIBILITY_GROUPS` updates the
    estimate with its own training examples, as the mean of a beta posterior.
    """
    combinations, training_df = _prepare_training_data(
        vehicles, eligibility_label(), "unlabelled_cars"
    )
    aggregations = [
        F.sum(F.col("label") * F.col("cars")).alias("qualifying"),
        F.sum("cars").alias("examples"),
    ]
    global_rate = (
        training_df.agg(*aggregations)
        .select(F.col("qualifying") / F.col("examples"))
        .scalar()
    )
    combinations = combinations.withColumn("probability", global_rate)
    for group_cols, prior_weight in ELIGIBILITY_GROUPS:
        posterior_mean = (F.col("qualifying") + prior_weight * F.col("probability")) / (
            F.col("examples") + prior_weight
        )
        combinations = (
            _with_group_totals(combinations, training_df, group_cols, *aggregations)
            .withColumn("probability", F.coalesce(posterior_mean, "probability"))
            .drop("qualifying", "examples")
        )
    return combinations


def holdout_errors(vehicles: DataFrame) -> DataFrame:
    """Evaluate both models on the holdout set against a baseline of the mean label per make and model.

    The `error` is the mean absolute error in miles for range, and the Brier score for eligibility.
    """
    range_metrics = _evaluate_predictions(
        vehicles, known_range_miles(), predict_range(vehicles), F.abs
    )
    eligibility_metrics = _evaluate_predictions(
        vehicles,
        eligibility_label(),
        predict_eligibility(vehicles),
        lambda residual: residual * residual,
    )
    return range_metrics.select(F.lit("electric_range").alias("target"), "*").union(
        eligibility_metrics.select(F.lit("cafv_eligibility"), "*")
    )


def _evaluate_predictions(
    vehicles: DataFrame,
    label: Column,
    predictions: DataFrame,
    loss_fn: Callable[[Column], Column],
) -> DataFrame:
    labelled_df = vehicles.filter(label.isNotNull()).withColumns(
        {"label": label, "held_out": is_held_out()}
    )
    counts = checkpoint(
        count_by(labelled_df, [*FEATURE_COLUMNS, "label", "held_out"], "cars")
    )
    training_df = counts.filter("not held_out")
    holdout_df = counts.filter("held_out")

    mean_label = _weighted_mean(F.col("label"))
    scored_df = lookup_join(
        holdout_df,
        predictions.toDF(*FEATURE_COLUMNS, "unlabelled", "prediction"),
        FEATURE_COLUMNS,
        "inner",
    )
    with_baseline = _with_group_totals(
        scored_df, training_df, MAKE_MODEL_KEY, mean_label.alias("model_mean")
    )
    return with_baseline.withColumn(
        "model_mean", F.coalesce("model_mean", training_df.agg(mean_label).scalar())
    ).agg(
        F.coalesce(F.sum("cars"), F.lit(0)).alias("held_out_cars"),
        _weighted_mean(loss_fn(F.col("prediction") - F.col("label"))).alias("error"),
        _weighted_mean(loss_fn(F.col("model_mean") - F.col("label"))).alias(
            "model_mean_error"
        ),
    )


def _prepare_training_data(
    vehicles: DataFrame, label: Column, unlabelled_count_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return each feature combination's unlabelled count and its training `cars` per `label`, in one scan."""
    counts = checkpoint(
        vehicles.groupBy(
            *FEATURE_COLUMNS, F.when(~is_held_out(), label).alias("label")
        ).agg(
            F.count("*").alias("cars"),
            F.count_if(label.isNull()).alias(unlabelled_count_col),
        )
    )
    combinations = counts.groupBy(*FEATURE_COLUMNS).agg(
        F.sum(unlabelled_count_col).alias(unlabelled_count_col)
    )
    return combinations, counts.filter(F.col("label").isNotNull())


def _with_group_totals(
    df: DataFrame,
    training_df: DataFrame,
    group_cols: Sequence[str],
    *aggregations: Column,
) -> DataFrame:
    return null_safe_join(
        df, training_df.groupBy(*group_cols).agg(*aggregations), group_cols, "left"
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(value.cast("double") * F.col("cars")) / F.sum("cars")
