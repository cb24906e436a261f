"""Group spelling variants in a corpus under their more frequent forms, using PartEnum signatures.

Each word is encoded as a binary vector with one dimension per (letter, occurrence number) pair.
A single insertion, deletion or substitution changes at most two dimensions. The dimensions are
split into parts, and one signature is generated for each way of excluding two parts, so words at
edit distance 1 always share a signature (Arasu, Ganti and Kaushik, "Efficient exact set-similarity
joins", 2006). An equi-join on signatures yields candidate pairs, which are verified by edit distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugbook.llm.expressions import let, lower_ascii
from plugbook.operators.joins import lookup_join, salted_join
from plugbook.operators.ranking import count_by
from plugbook.settings import SHUFFLE_PARTITIONS
from plugbook.workspace import checkpoint, measure_size, materialize_as_parquet

# A word is a run of ASCII letters and code points U+00C0 to U+00FF.
LATIN_WORD = "[A-Za-zÀ-ÿ]+"
# Spark's levenshtein is quadratic in word length, so longer words use a separate check.
_SHORT_WORD_BYTES = 256
# Expected sample count for a signature at the skew threshold. Missing a hot key only affects performance.
_SEEN_OF_A_CROWD = 64


@dataclass(frozen=True)
class SpellingConfig:
    """Vocabulary thresholds and the minimum frequency ratio of a canonical form to its variant.

    `parts` and `crowd` only affect performance. More parts mean more signatures per word and fewer
    candidate pairs. `crowd` is the skew threshold: a signature shared by more than roughly that many
    words is split into finer join keys, without losing any pairs.
    """

    min_length: int = 5
    min_count: int = 3
    form_ratio: float = 2
    parts: int = 6
    crowd: int = 2048

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.form_ratio <= 1 or self.parts < 3:
            raise ValueError(
                f"Expected min_length >= 1, form_ratio > 1 and parts >= 3, not {self}"
            )


def extract_words(documents: DataFrame, pattern: str = LATIN_WORD) -> DataFrame:
    """Return `doc_id` and `word` for every match of `pattern` in the full `text`, with A-Z lowercased.

    Null and empty texts produce no rows. Null ids are preserved, duplicate rows are not
    deduplicated, and other columns are ignored.
    """
    words = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(pattern), 0)
    return documents.select("doc_id", F.explode(words).alias("word"))


def group_spellings(
    occurrences_df: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Group the spelling variants of `word` in `occurrences_df`, which has one row per word occurrence.

    Returns one row per word that meets `min_length` and `min_count`: `word`, its count `n`, the
    number `n_near` of such words at edit distance 1, and its canonical `form` with count `form_n`.
    The form is the most frequent neighbour, with ties broken by code-point order, and is null unless
    it is at least `form_ratio` times as frequent. `root` is the end of the chain of forms, or the
    word itself if it has no form.

    Null and empty words are dropped, long words are compared without truncation, and other columns
    are ignored. Empty input returns no rows.
    """
    counts_df = count_by(occurrences_df, ["word"], "n")
    meets_thresholds = (F.col("n") >= config.min_count) & (
        F.length("word") >= config.min_length
    )
    vocabulary_df = materialize_as_parquet(
        counts_df.filter(meets_thresholds), "vocabulary"
    )

    pairs_df = near_words(vocabulary_df, config)
    edges_df = pairs_df.union(pairs_df.select("other", "word")).join(
        vocabulary_df.toDF("other", "other_n"), "other"
    )
    top_neighbour = F.min(F.struct((-F.col("other_n")).alias("rarity"), "other")).alias(
        "best"
    )
    words_df = vocabulary_df.join(
        edges_df.groupBy("word").agg(F.count("*").alias("n_near"), top_neighbour),
        "word",
        "left",
    )

    form_n = -F.col("best.rarity")
    has_form = form_n >= F.col("n") * config.form_ratio
    form = F.when(has_form, F.col("best.other"))
    forms_df = words_df.select(
        "word",
        form.alias("form"),
        F.coalesce(form, "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, form_n).alias("form_n"),
    )
    return _resolve_roots(materialize_as_parquet(forms_df, "forms"))


def near_words(
    vocabulary_df: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return all pairs at edit distance 1 among the distinct, non-empty `word` values, with `word` < `other`."""
    repartitioned_df = vocabulary_df.repartition(
        SHUFFLE_PARTITIONS.get(vocabulary_df.sparkSession), "word"
    )
    vectors_df = checkpoint(
        repartitioned_df.select("word", _part_hashes(config.parts).alias("parts"))
    )
    signatures_df = vectors_df.select("word", F.inline(_build_signatures(config.parts)))
    word = F.col("word")
    sample_modulus = max(config.crowd // _SEEN_OF_A_CROWD, 1)
    sample_counts_df = count_by(
        signatures_df.filter(F.xxhash64(word) % sample_modulus == 0),
        ["signature"],
        "words",
    )
    hot_keys = measure_size(
        materialize_as_parquet(
            sample_counts_df.filter(F.col("words") * sample_modulus > config.crowd),
            "crowded-signatures",
        )
    )
    if hot_keys.rows:
        rekeyed_df = lookup_join(
            signatures_df, hot_keys, ["signature"], "semi"
        ).withColumn("signature", F.explode(_edit_position_keys()))
        signatures_df = lookup_join(
            signatures_df, hot_keys, ["signature"], "anti"
        ).unionByName(rekeyed_df)

    # A single edit leaves one half of the word unchanged, so a one-byte hash per half cheaply prunes most candidates.
    half_length = F.shiftright(F.length(word) - F.col("is_longer").cast("int"), 1)
    halves = {"head": F.left(word, half_length), "tail": F.right(word, half_length)}
    signatures_df = signatures_df.withColumns(
        {name: F.hash(half).bitwiseAND(255) for name, half in halves.items()}
    )
    candidates_df = signatures_df.alias("a").join(
        signatures_df.alias("b").hint("merge"), "signature"
    )
    passes_prefilter = F.expr(
        "(a.head = b.head OR a.tail = b.tail) AND NOT (a.is_longer AND b.is_longer) AND a.word < b.word"
    )
    is_long_or_near = (F.octet_length("a.word") > _SHORT_WORD_BYTES) | (
        F.levenshtein("a.word", "b.word", 1) == 1
    )
    pairs_df = (
        candidates_df.filter(passes_prefilter & is_long_or_near)
        .select("a.word", F.col("b.word").alias("other"))
        .distinct()
    )
    # The long-word check would disable whole-stage codegen for the join, so it runs on the materialized pairs.
    is_short = F.octet_length(word) <= _SHORT_WORD_BYTES
    return materialize_as_parquet(pairs_df, "near-words").filter(
        is_short | _is_one_edit_apart(word, F.col("other"))
    )


def _part_hashes(parts: int) -> Column:
    """Return one hash per part, computed over the dimensions that are set in the vector of `word`."""
    word = F.col("word")

    def get_letter_dimensions(letter: Column) -> Column:
        letter_count = F.length(word) - F.length(F.replace(word, letter))
        return F.transform(
            F.sequence(F.lit(1), letter_count),
            lambda occurrence: F.xxhash64(letter, occurrence),
        )

    def hash_part(dimensions: Column, part: int) -> Column:
        part_dimensions = F.filter(
            dimensions, lambda dimension: F.pmod(dimension, F.lit(parts)) == part
        )
        return F.aggregate(
            part_dimensions,
            F.lit(0).cast("long"),
            lambda acc, dimension: acc.bitwiseXOR(dimension),
        )

    vector = F.flatten(
        F.transform(F.array_distinct(F.split(word, "")), get_letter_dimensions)
    )
    return let(
        vector,
        lambda dimensions: F.array(
            *(hash_part(dimensions, part) for part in range(parts))
        ),
    )


def _build_signatures(parts: int) -> Column:
    """Build a word's signatures, each of which includes the length of the words it should match.

    Words of equal length may differ in any two parts. Words one letter shorter, matched by the
    `is_longer` signatures, differ in only one part, so excluding each part once is sufficient.
    """
    length = F.length("word")
    hashes = [F.col("parts")[part] for part in range(parts)]

    def build_signature(excluded_parts: tuple[int, int], is_longer: bool) -> Column:
        included_hashes = (
            part_hash
            for part, part_hash in enumerate(hashes)
            if part not in excluded_parts
        )
        signature = F.xxhash64(
            length - int(is_longer),
            F.lit(excluded_parts[0] * parts + excluded_parts[1]),
            *included_hashes,
        )
        return F.struct(
            signature.alias("signature"), F.lit(is_longer).alias("is_longer")
        )

    pair_starts = sorted({min(start, parts - 2) for start in range(0, parts, 2)})
    return F.array(
        *(build_signature(pair, False) for pair in combinations(range(parts), 2)),
        *(build_signature((start, start + 1), True) for start in pair_starts),
    )


def _edit_position_keys() -> Column:
    """Split a skewed signature, such as one shared by many anagrams, into one join key per edit position.

    Each key includes the rest of the word, so words that share a key differ by a single letter.
    """
    word = F.col("word")
    signature = F.col("signature")

    def build_key(position: Column) -> Column:
        remainder = F.overlay(word, F.lit(""), position, 1)
        return F.xxhash64(
            signature, F.when(F.col("is_longer"), 0).otherwise(position), remainder
        )

    full_word_key = F.xxhash64(signature, F.lit(0), word)
    return F.array_append(
        F.transform(F.sequence(F.lit(1), F.length(word)), build_key), full_word_key
    )


def _is_one_edit_apart(word: Column, other: Column) -> Column:
    """Check whether two distinct words differ by one inserted, deleted or substituted code point."""
    char_matches = F.zip_with(
        F.split(word, ""),
        F.split(other, ""),
        lambda left, right: left.eqNullSafe(right),
    )
    first_mismatch = F.array_position(char_matches, False).cast("int")
    length_diff = F.length(word) - F.length(other)
    suffix = F.substr(word, first_mismatch + (length_diff >= 0).cast("int"))
    return suffix == F.substr(other, first_mismatch + (length_diff <= 0).cast("int"))


def _resolve_roots(words_df: DataFrame) -> DataFrame:
    """Resolve each `root` to the end of its chain by pointer jumping, doubling the distance per iteration.

    Frequency strictly increases along a chain, so there are no cycles and chains are short.
    """
    while True:
        pointers_df = words_df.filter(F.col("form").isNotNull()).select(
            F.col("word").alias("root"), F.col("root").alias("next")
        )
        joined_df = materialize_as_parquet(
            salted_join(words_df, pointers_df, ["root"]), "roots"
        )
        if joined_df.filter(F.col("next").isNotNull()).isEmpty():
            return words_df
        words_df = joined_df.withColumn("root", F.coalesce("next", "root")).drop("next")
