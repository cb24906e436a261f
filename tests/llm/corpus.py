"""Builders for small test corpora. All words, addresses and numbers are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugbook.llm import datasets
from plugbook.workspace import create_local_frame
from tests.comparison import assert_same_rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "host hash cell shard entry text_hash class_id n_links frequent kept n_words remaining kinds rewritten digest "
    "prefix path rule verdict original uri vote declared start length ids offset messages _salt _right_source"
).split()


def words(
    rng: Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(
    rng: Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(words(rng, num_words, alphabet))


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = random_text(rng, 1)
    return " ".join(tokens)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    df = create_local_frame(spark, rows, schema).repartition(3)
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def assert_matches_statement(
    result_df: DataFrame, query: str, **tables: DataFrame
) -> None:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(
                name, df.select(*getattr(datasets, name.upper()).schema.names).toArrow()
            )
        expected = connection.sql(query)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
