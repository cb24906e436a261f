"""Detect and correct spelling variants and missing values that fragment report groups."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from plugbook.functions.text import WHITE_SPACE_PATTERN
from plugbook.operators.edit_distance import fuzzy_join
from plugbook.operators.joins import lookup_join
from plugbook.operators.ranking import count_by, order_by_count_desc
from plugbook.schema import CITY_KEY, VEHICLE_ID
from plugbook.workspace import checkpoint

NAME_COLUMNS = ("city", "make", "model")


@F.pandas_udf(StringType())
def _compose_and_lower(spellings: pd.Series) -> pd.Series:
    """Apply NFC normalization and lowercase. Runs in Python because Spark has no Unicode normalization."""
    return spellings.map(
        lambda spelling: unicodedata.normalize("NFC", spelling).lower(),
        na_action="ignore",
    )


def normalize_spelling(spelling: Column) -> Column:
    """Normalize `spelling` to lowercase NFC with whitespace trimmed and collapsed. Accents are preserved."""
    return F.trim(
        F.regexp_replace(_compose_and_lower(spelling), f"{WHITE_SPACE_PATTERN}++", " ")
    )


def find_name_variants(
    vehicles: DataFrame, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Find spellings that differ from another only in case, whitespace or Unicode form.

    Spellings are aggregated first, so each distinct value is normalized only once.
    """
    group_rows = F.sum("num_rows").over(_variant_window())
    spelling_counts = _count_spellings(vehicles, columns).withColumn(
        "group_rows", group_rows
    )
    return spelling_counts.where(F.col("group_rows") > F.col("num_rows"))


def build_spelling_corrections(
    vehicles: DataFrame, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Map each blank or non-canonical `spelling` to its canonical form (`usual`), per `column_name`.

    The most frequent variant is canonical, with ties broken lexicographically. Blanks map to the empty string.
    """
    canonical_spelling = F.first("spelling").over(
        _variant_window().orderBy(order_by_count_desc("num_rows", ["spelling"]))
    )
    is_blank = F.col("normal_form") == ""
    mapping = _count_spellings(vehicles, columns).withColumn(
        "usual", F.when(is_blank, "").otherwise(canonical_spelling)
    )
    return mapping.where(is_blank | (F.col("usual") != F.col("spelling"))).select(
        "column_name", "spelling", "usual"
    )


def suggest_city_corrections(vehicles: DataFrame, min_ratio: int = 10) -> DataFrame:
    """Suggest a correction for each rare city name: a city in the same state, within edit distance 2,
    with at least `min_ratio` times as many rows.

    Candidates are ranked by edit distance, then by frequency. A tie for first place yields no suggestion.
    """
    return _suggest_cities(
        checkpoint(count_by(vehicles.dropna(subset=CITY_KEY), CITY_KEY, "num_rows")),
        min_ratio,
    )


def cars_per_repaired_city(vehicles: DataFrame, min_ratio: int = 10) -> DataFrame:
    """Count cars per state and corrected city name. `repaired_cars` counts those whose city name changed.

    Spellings that match after `normalize_spelling` are first mapped to their most frequent variant. Names that are
    still rare are then corrected as in `suggest_city_corrections`. Rows with a null state or city are counted as is.
    """
    can_repair = F.col("state").isNotNull() & F.col("city").isNotNull()
    spelling_counts = count_by(vehicles, CITY_KEY, "cars").withColumn(
        "form", F.when(can_repair, normalize_spelling(F.col("city")))
    )
    frequency_window = Window.partitionBy("state", "form").orderBy(
        order_by_count_desc("cars", ["city"])
    )
    canonical_spelling = F.when(
        can_repair, F.first("city").over(frequency_window)
    ).otherwise(F.col("city"))
    canonicalized = checkpoint(
        spelling_counts.select(
            "state",
            F.col("city").alias("stored"),
            canonical_spelling.alias("city"),
            "cars",
        )
    )

    city_counts = checkpoint(
        canonicalized.dropna(subset=CITY_KEY)
        .groupBy(*CITY_KEY)
        .agg(F.sum("cars").alias("num_rows"))
    )
    suggestions = _suggest_cities(city_counts, min_ratio).select(
        *CITY_KEY, "suggested_city"
    )
    repaired = canonicalized.join(suggestions, list(CITY_KEY), "left").withColumn(
        "city", F.coalesce("suggested_city", "city")
    )
    return repaired.groupBy(*CITY_KEY).agg(
        F.sum("cars").alias("num_electric_cars"),
        F.sum(
            F.when(F.col("stored") != F.col("city"), F.col("cars")).otherwise(0)
        ).alias("repaired_cars"),
    )


def backfill_models_by_vin(vehicles: DataFrame) -> DataFrame:
    """Return the rows with a null model, each with the strict majority of its VIN's non-null models, if any.

    The stored VIN is the ten-character prefix that encodes make, model and year.
    """
    rows_without_model = vehicles.where(F.col("model").isNull()).select(
        VEHICLE_ID, "vin", "make"
    )
    return lookup_join(
        rows_without_model, majority_model_by_vin(vehicles), ["vin"]
    ).fillna(0, ["witnesses"])


def majority_model_by_vin(vehicles: DataFrame) -> DataFrame:
    """Return, per `vin`, the count of non-null models (`witnesses`) and their strict majority (`filled_model`), if any."""
    model_counts = count_by(
        vehicles.dropna(subset=["vin", "model"]), ["vin", "model"], "votes"
    )
    return model_counts.groupBy("vin").agg(
        F.sum("votes").alias("witnesses"),
        F.when(F.max("votes") * 2 > F.sum("votes"), F.max_by("model", "votes")).alias(
            "filled_model"
        ),
    )


def _variant_window() -> WindowSpec:
    return Window.partitionBy("column_name", "normal_form")


def _count_spellings(vehicles: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted = vehicles.unpivot([], list(columns), "column_name", "spelling").dropna()
    spelling_counts = count_by(unpivoted, ["column_name", "spelling"], "num_rows")
    return spelling_counts.select(
        "column_name",
        "spelling",
        normalize_spelling(F.col("spelling")).alias("normal_form"),
        "num_rows",
    )


def _suggest_cities(city_counts: DataFrame, min_ratio: int) -> DataFrame:
    candidates = city_counts.where(F.col("num_rows") >= min_ratio).toDF(
        "state", "suggested_city", "suggested_rows"
    )
    meets_min_ratio = F.col("suggested_rows") >= F.col("num_rows") * min_ratio
    matches = fuzzy_join(
        city_counts, "city", candidates, "suggested_city", "state", meets_min_ratio
    )

    rank_key = F.struct("distance", "suggested_rows")
    rank_window = Window.partitionBy(*CITY_KEY).orderBy(
        "distance", F.desc("suggested_rows")
    )
    ranked = matches.where(F.col("distance") > 0).withColumns(
        {
            "place": F.row_number().over(rank_window),
            "runner_up": F.lead(rank_key).over(rank_window),
        }
    )
    unambiguous_matches = ranked.where(
        (F.col("place") == 1) & ~F.col("runner_up").eqNullSafe(rank_key)
    )
    return unambiguous_matches.select(
        *CITY_KEY, "suggested_city", "distance", "num_rows", "suggested_rows"
    )
