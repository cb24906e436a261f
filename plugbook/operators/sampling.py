"""Random sampling with exact sample sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plugbook.operators.joins import null_safe_join, lookup_join
from plugbook.operators.ranking import count_by
from plugbook.workspace import checkpoint

# The probability that a stratum's cutoff falls outside the waitlist is below exp(-_CONFIDENCE).
_CONFIDENCE = 40.0


def stratified_sample(
    df: DataFrame, stratum_col: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample ceil(n / one_in) of each stratum's n rows without replacement, adding a sampling `weight`.

    Each row gets a random key and the smallest keys are selected. To avoid sorting whole strata, keys
    well below the expected cutoff are accepted, those well above are rejected, and only a waitlist of
    about the square root of the sample size is ranked (Meng, "Scalable Simple Random Sampling
    and Stratified Sampling", 2013).
    """
    stratum_size = F.col("_size")
    sample_size = F.col("_wanted")
    random_key = F.col("_draw")
    strata = count_by(df, [stratum_col], "_size").withColumn(
        "_wanted", F.expr(f"(_size + {one_in - 1}) div {one_in}")
    )
    margin = _CONFIDENCE + F.sqrt(_CONFIDENCE**2 + 2 * _CONFIDENCE * sample_size)

    # Checkpoint so that the accepted and waitlisted rows are derived from the same random keys.
    keyed_df = lookup_join(df, strata, [stratum_col], "inner").withColumn(
        "_draw", F.rand(seed)
    )
    candidates = checkpoint(
        keyed_df.filter(random_key * stratum_size < sample_size + margin)
    )
    is_accepted = random_key * stratum_size < sample_size - margin

    remaining_quotas = candidates.groupBy(stratum_col, "_wanted").agg(
        (sample_size - F.count_if(is_accepted)).alias("_open"),
        F.count_if(~is_accepted).alias("_waiting"),
    )
    quota_check = F.assert_true(
        F.col("_open").between(0, F.col("_waiting")), "Unlucky draw; use another seed"
    )
    remaining_quotas = remaining_quotas.filter(quota_check.isNull()).select(
        stratum_col, "_open"
    )
    selected_from_waitlist = (
        null_safe_join(candidates.filter(~is_accepted), remaining_quotas, [stratum_col])
        .withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(stratum_col).orderBy(random_key)),
        )
        .filter(F.col("_place") <= F.col("_open"))
    )
    sample = candidates.filter(is_accepted).unionByName(
        selected_from_waitlist.drop("_place", "_open")
    )
    return sample.select(*df.columns, (stratum_size / sample_size).alias("weight"))
