"""Allow or block URLs using host and path rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plugbook.llm.expressions import lower_ascii, null_to_empty, url_host, url_path
from plugbook.operators.joins import lookup_join
from plugbook.workspace import checkpoint_and_measure

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"
# Cap the rule path length to bound the number of distinct lengths collected to the driver.
MAX_RULE_PATH = 2048


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of (verdict, host, path) rules."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules)).cast(
        f"array<struct<{RULE_SCHEMA}>>"
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(rules_array))


def apply_url_rules(
    pages: DataFrame, rules_df: DataFrame, default: str = ALLOW, prefix_bits: int = 32
) -> DataFrame:
    """Match `pages` (`page_id`, `url`) against a potentially large `rules_df` (`verdict`, `host`, `path`).

    A rule matches its host and all subdomains when the URL path starts with the rule's path. Each
    URL is exploded into the cross product of its host suffixes and path prefixes, limited by the
    lengths found in the rules. These are joined to the rules on the first `prefix_bits` of their
    SHA-256 and verified against the full digest. The longest rule takes precedence; ties go to a
    blocking rule, then to the longer host.

    Returns `page_id`, `host`, `path`, the matched `rule` or null, and its `verdict` or `default`.
    A null URL, or one without `://`, has an empty host and path and matches no rule. Long URLs are
    not truncated. Null ids are preserved, and duplicate rows are deduplicated. Rules without a
    host are ignored, a null path matches all paths, and any verdict other than `allow` blocks. Other
    columns are ignored. Empty `pages` returns no rows; with no rules, every page gets the default.
    """
    if not 1 <= prefix_bits <= 32:
        raise ValueError(f"A prefix has 1 to 32 bits, not {prefix_bits}")
    host, path = F.col("host"), F.col("path")
    normalized_rules_df = rules_df.filter(host != "").select(
        (~F.col("verdict").eqNullSafe(ALLOW)).alias("blocks"),
        lower_ascii(host).alias("host"),
        null_to_empty(path).alias("path"),
    )
    rule = F.concat(host, path)
    precedence = F.struct(
        F.length(rule).alias("length"),
        "blocks",
        F.length(host).alias("host"),
        rule.alias("rule"),
    )
    digest = F.sha2(rule, 256)
    rule_lookup = checkpoint_and_measure(
        normalized_rules_df.select(
            _hash_prefix(digest, prefix_bits).alias("prefix"),
            digest.alias("rule_digest"),
            precedence.alias("precedence"),
            F.size(F.split(host, r"\.")).alias("labels"),
            F.least(F.length(path), F.lit(MAX_RULE_PATH + 1)).alias("path_length"),
        )
    )
    max_labels, path_lengths = rule_lookup.frame.agg(
        F.max("labels"), F.collect_set("path_length")
    ).first()
    if max(path_lengths, default=0) > MAX_RULE_PATH:
        raise ValueError(f"A rule's path is longer than {MAX_RULE_PATH} characters")

    parsed_df = pages.select(
        "page_id", "url", url_host("url").alias("host"), url_path("url").alias("path")
    )
    exploded_df = parsed_df.withColumn(
        "expression",
        F.explode_outer(_build_lookup_keys(host, path, max_labels or 1, path_lengths)),
    )
    hashed_df = exploded_df.withColumn("digest", F.sha2("expression", 256))
    hashed_df = hashed_df.withColumn("prefix", _hash_prefix("digest", prefix_bits))
    candidates_df = lookup_join(
        hashed_df, rule_lookup.select("prefix", "rule_digest", "precedence"), ["prefix"]
    )
    match_precedence = F.when(
        F.col("digest") == F.col("rule_digest"), F.col("precedence")
    )
    best_match_df = candidates_df.groupBy("page_id", "url", "host", "path").agg(
        F.max(match_precedence).alias("winner")
    )
    verdict = (
        F.when(F.col("winner").isNull(), default)
        .when(F.col("winner.blocks"), BLOCK)
        .otherwise(ALLOW)
    )
    return best_match_df.select(
        "page_id", "host", "path", "winner.rule", verdict.alias("verdict")
    )


def _build_lookup_keys(
    host: Column, path: Column, max_labels: int, path_lengths: list[int]
) -> Column:
    label_counts = F.sequence(
        F.lit(1), F.least(F.size(F.split(host, r"\.")), F.lit(max_labels))
    )
    suffixes = F.transform(
        label_counts,
        lambda count: F.call_function("substring_index", host, F.lit("."), -count),
    )
    prefix_lengths = F.filter(
        F.lit(sorted(path_lengths)).cast("array<int>"),
        lambda length: length <= F.length(path),
    )
    return F.flatten(
        F.transform(
            suffixes,
            lambda s: F.transform(
                prefix_lengths, lambda n: F.concat(s, F.left(path, n))
            ),
        )
    )


def _hash_prefix(digest: Column | str, bits: int) -> Column:
    return F.shiftright(
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), 32 - bits
    )
