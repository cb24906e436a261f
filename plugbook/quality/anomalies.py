"""Anomaly detection for vehicle registrations."""

from __future__ import annotations

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugbook.operators.joins import lookup_join
from plugbook.operators.ranking import count_by
from plugbook.schema import MAKE_MODEL_KEY, VEHICLE_ID
from plugbook.workspace import checkpoint, measure_size


class Expectation(NamedTuple):
    """A soft functional dependency: rows with the same `context` usually have the same `values`."""

    name: str
    context: tuple[str, ...]
    values: tuple[str, ...]


EXPECTATIONS = (
    Expectation("place_for_postal_code", ("postal_code",), ("state", "county", "city")),
    Expectation("vehicle_for_vin", ("vin",), (*MAKE_MODEL_KEY, "model_year")),
    Expectation("year_for_vehicle", MAKE_MODEL_KEY, ("model_year",)),
    Expectation(
        "type_for_vehicle", (*MAKE_MODEL_KEY, "model_year"), ("electric_vehicle_type",)
    ),
    Expectation(
        "range_for_vehicle", (*MAKE_MODEL_KEY, "model_year"), ("electric_range",)
    ),
    Expectation("price_for_vehicle", (*MAKE_MODEL_KEY, "model_year"), ("base_msrp",)),
    Expectation("make_for_county", ("state", "county"), ("make",)),
)
ZERO_AS_NULL_COLUMNS = ("electric_range", "base_msrp")


def score_registration_anomalies(
    vehicles: DataFrame, review_threshold_bits: float = 7.0
) -> DataFrame:
    """Score each registration by how far it deviates from the `EXPECTATIONS`.

    Each expectation adds log2(count of the most frequent values / count of the row's values) within
    the row's context. A typical row scores 0, and one whose range is a thousand times rarer than its
    model's most frequent range scores about 10. Missing values are not scored. `reason` names the largest
    contributor, and `needs_review` is true when its contribution reaches `review_threshold_bits`.
    """
    surprisal = checkpoint(_compute_surprisal(vehicles))
    checked_columns = dict.fromkeys(
        column for rule in EXPECTATIONS for column in (*rule.context, *rule.values)
    )
    scored = vehicles.select(VEHICLE_ID, *checked_columns)
    for rule in EXPECTATIONS:
        # Size each rule's lookup table separately, so that one large table does not force a shuffle for every rule.
        rule_lookup = measure_size(
            surprisal.filter(F.col("rule") == rule.name).drop("rule")
        )
        joined = lookup_join(
            scored.withColumn("combination", _key(rule.context + rule.values)),
            rule_lookup,
            ["combination"],
        )
        scored = joined.withColumn(rule.name, F.coalesce("bits", F.lit(0.0))).drop(
            "combination", "bits"
        )

    rule_scores = {rule.name: F.col(rule.name) for rule in EXPECTATIONS}
    top_rule = F.greatest(
        *(
            F.struct(bits.alias("bits"), F.lit(name).alias("name"))
            for name, bits in rule_scores.items()
        )
    )
    return scored.select(
        VEHICLE_ID,
        *checked_columns,
        sum(rule_scores.values()).alias("score"),
        F.when(top_rule["bits"] > 0, top_rule["name"]).alias("reason"),
        (top_rule["bits"] >= review_threshold_bits).alias("needs_review"),
    )


def _compute_surprisal(vehicles: DataFrame) -> DataFrame:
    """Compute, in one pass, the `bits` of each `rule` and `combination` that is rarer than its context's mode."""
    rule_keys = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            _key(rule.context).alias("context"),
            _key(rule.context + rule.values).alias("combination"),
        )
        for rule in EXPECTATIONS
    ]
    exploded = vehicles.select(F.inline(F.array(*rule_keys))).dropna()
    counts = checkpoint(count_by(exploded, exploded.columns, "cars"))
    context_stats = counts.groupBy("rule", "context").agg(
        F.max("cars").alias("usual_cars"), F.min("cars").alias("fewest_cars")
    )
    non_uniform_contexts = context_stats.filter(
        F.col("fewest_cars") < F.col("usual_cars")
    )
    rare_combinations = counts.join(non_uniform_contexts, ["rule", "context"]).filter(
        F.col("cars") < F.col("usual_cars")
    )
    return rare_combinations.select(
        "rule", "combination", F.log2(F.col("usual_cars") / F.col("cars")).alias("bits")
    )


def _key(columns: tuple[str, ...]) -> Column:
    """Return a hash of `columns`, or null if any value is missing."""
    presence_checks = [
        F.col(name) != 0 if name in ZERO_AS_NULL_COLUMNS else F.col(name).isNotNull()
        for name in columns
    ]
    return F.when(reduce(operator.and_, presence_checks), F.xxhash64(*columns))
