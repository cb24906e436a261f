"""Record linkage for extract rows without a usable vehicle id.

Many vehicles share the stored VIN prefix, so matching attributes alone are weak evidence. A link also
requires a known id to be missing from exactly the extracts that contain an anonymous record with its
attributes. Candidates are aggregated per block and extract rather than compared pairwise, so a large
block of similar vehicles has linear cost and is left unresolved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugbook.operators.joins import lookup_join
from plugbook.operators.periods import PeriodIndex
from plugbook.operators.ranking import count_by, first_per_group
from plugbook.schema import EXTRACT_DATE, MAKE_MODEL_KEY, VEHICLE_ID
from plugbook.workspace import checkpoint

PLACEHOLDER_ID = 0
VEHICLE_SPEC_COLUMNS = ("vin", *MAKE_MODEL_KEY, "model_year")
ADDRESS_COLUMNS = ("state", "city", "postal_code", "vehicle_location")
# Blocking keys for candidate matching, ordered from strongest to weakest evidence.
BLOCKING_KEYS = {
    "same_address": VEHICLE_SPEC_COLUMNS + ADDRESS_COLUMNS,
    "same_vehicle": VEHICLE_SPEC_COLUMNS,
}
# Anonymous records that share the most specific blocking key are treated as one vehicle.
TRACK_BLOCKING_KEY = "same_address"


def link_anonymous_records(extracts: DataFrame) -> DataFrame:
    """Link each record with a null or placeholder id to a vehicle, returning one row per such record.

    `linked_vehicle_id` is the vehicle's real id if exactly one candidate matches. `car_key` is shared
    by all records of a vehicle, even when its id is unknown. `evidence` is one of:

    - same_address: an id with the same specification and address is missing while the record is present
    - same_vehicle: as above, but the address changed when the vehicle lost or regained its id
    - anonymous_only: no id matches, but the record also appears in other extracts
    - unlinked: nothing matches, or the record has no VIN
    """
    period_index = PeriodIndex(extracts, EXTRACT_DATE)
    records = period_index.number(extracts).withColumns(
        {name: _block(name, columns) for name, columns in BLOCKING_KEYS.items()}
    )
    is_anonymous = F.col(VEHICLE_ID).isNull() | (F.col(VEHICLE_ID) == PLACEHOLDER_ID)
    anonymous_records = checkpoint(
        records.filter(is_anonymous).select(
            "period",
            VEHICLE_ID,
            *VEHICLE_SPEC_COLUMNS,
            *ADDRESS_COLUMNS,
            *BLOCKING_KEYS,
        )
    )

    # A track groups the records of one anonymous vehicle across extracts by their blocking keys.
    observed_periods = F.collect_set("period").alias("periods")
    tracks = checkpoint(
        anonymous_records.dropna(subset=list(BLOCKING_KEYS))
        .groupBy(*BLOCKING_KEYS)
        .agg(observed_periods)
    )
    links = _drop_conflicting_links(
        _match_candidates(
            tracks, _find_missing_ids(records.filter(~is_anonymous), tracks)
        )
    )
    resolved_tracks = tracks.join(links, TRACK_BLOCKING_KEY, "left").select(
        TRACK_BLOCKING_KEY,
        "linked_vehicle_id",
        "evidence",
        F.size("periods").alias("extracts_seen"),
    )

    linked_id = F.col("linked_vehicle_id")
    car_key = F.coalesce(
        linked_id.cast("string"),
        F.concat(F.lit("anonymous-"), F.hex(TRACK_BLOCKING_KEY)),
    )
    evidence = F.coalesce(
        "evidence",
        F.when(F.col("extracts_seen") > 1, "anonymous_only").otherwise("unlinked"),
    )
    return period_index.date(
        lookup_join(anonymous_records, resolved_tracks, [TRACK_BLOCKING_KEY])
    ).select(
        EXTRACT_DATE,
        VEHICLE_ID,
        *VEHICLE_SPEC_COLUMNS,
        *ADDRESS_COLUMNS,
        linked_id,
        car_key.alias("car_key"),
        evidence.alias("evidence"),
    )


def _block(name: str, columns: tuple[str, ...]) -> Column:
    """Hash `columns` into a blocking key that is sensitive to null positions. The key is null if the VIN is null."""
    hash_inputs = [
        expr for column in columns for expr in (F.col(column).isNull(), F.col(column))
    ]
    return F.when(F.col("vin").isNotNull(), F.xxhash64(F.lit(name), *hash_inputs))


def _explode_blocking_keys(df: DataFrame) -> DataFrame:
    """Explode each row into one row per `block`, where `tier` is the key's position in `BLOCKING_KEYS`."""
    return df.select("*", F.posexplode(F.array(*BLOCKING_KEYS)).alias("tier", "block"))


def _find_missing_ids(identified_records: DataFrame, tracks: DataFrame) -> DataFrame:
    """For each `block` and `period`, find the id that is absent but appears in the block in an adjacent period.

    `candidate` holds that id and the periods in which it appears, and is null if there are multiple such ids.
    """
    similar_records = lookup_join(
        identified_records,
        tracks.select("same_vehicle").distinct(),
        ["same_vehicle"],
        "semi",
    )
    candidate_blocks = checkpoint(
        similar_records.select(VEHICLE_ID, "period", *BLOCKING_KEYS).distinct()
    )
    candidate_records = lookup_join(
        identified_records,
        candidate_blocks.select(VEHICLE_ID).distinct(),
        [VEHICLE_ID],
        "semi",
    )
    periods_by_id = candidate_records.groupBy(VEHICLE_ID).agg(
        F.sort_array(F.collect_set("period")).alias("listed_in")
    )

    missing_periods = F.array_except(
        F.array(F.col("period") - 1, F.col("period") + 1), "listed_in"
    )
    absences = lookup_join(
        candidate_blocks, periods_by_id, [VEHICLE_ID], "inner"
    ).withColumn("period", F.explode(missing_periods))
    unique_candidate = F.when(
        F.min(VEHICLE_ID) == F.max(VEHICLE_ID), F.min(F.struct(VEHICLE_ID, "listed_in"))
    )
    return (
        _explode_blocking_keys(absences)
        .groupBy("block", "period")
        .agg(unique_candidate.alias("candidate"))
    )


def _match_candidates(tracks: DataFrame, missing_ids: DataFrame) -> DataFrame:
    """Return one row per `period` for each track with exactly one matching id in its best tier that has candidates."""
    track_blocks = _explode_blocking_keys(
        tracks.withColumn("period", F.explode("periods"))
    )
    candidates = lookup_join(track_blocks, missing_ids, ["block", "period"], "inner")
    candidate_id = F.col("candidate")[VEHICLE_ID]
    eligible_candidates = candidates.filter(
        candidate_id.isNull()
        | ~F.arrays_overlap("periods", F.col("candidate.listed_in"))
    )

    is_unique = (F.count(candidate_id) == F.count("*")) & (
        F.min(candidate_id) == F.max(candidate_id)
    )
    matches_by_tier = eligible_candidates.groupBy(
        TRACK_BLOCKING_KEY, "periods", "tier"
    ).agg(F.when(is_unique, F.min(candidate_id)).alias("linked_vehicle_id"))
    best_matches = first_per_group(
        matches_by_tier, [TRACK_BLOCKING_KEY], ["tier"]
    ).dropna()
    return checkpoint(
        best_matches.withColumn("period", F.explode("periods")).drop("periods")
    )


def _drop_conflicting_links(matches: DataFrame) -> DataFrame:
    """Drop links where another track matches the same id and period at an equal or better tier.

    An id can belong to only one record per extract.
    """
    conflict_keys = ["linked_vehicle_id", "period"]
    winning_tier = F.when(F.min_by("claimants", "tier") == 1, F.min("tier")).alias(
        "winning_tier"
    )
    winning_tiers = (
        count_by(matches, [*conflict_keys, "tier"], "claimants")
        .groupBy(*conflict_keys)
        .agg(winning_tier)
    )
    links = (
        lookup_join(matches, winning_tiers, conflict_keys, "inner")
        .groupBy(TRACK_BLOCKING_KEY, "linked_vehicle_id", "tier")
        .agg(
            F.bool_and(F.col("tier").eqNullSafe(F.col("winning_tier"))).alias(
                "wins_everywhere"
            )
        )
        .filter("wins_everywhere")
    )
    return links.select(
        TRACK_BLOCKING_KEY,
        "linked_vehicle_id",
        F.lit(list(BLOCKING_KEYS))[F.col("tier")].alias("evidence"),
    )
