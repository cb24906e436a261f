"""Pipeline from raw documents to training sequences: filter, deduplicate, decontaminate, pseudonymise and pack.

Each stage consumes the full output of the previous one. All but the last return the `DOCUMENTS` columns
and ignore any others. Empty input produces empty output, and text is never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugbook.llm import decontamination, packing, pii, quality, similarity
from plugbook.llm.datasets import BENCHMARK, DOCUMENTS
from plugbook.llm.expressions import text_hash
from plugbook.llm.queries import get_pseudonym_key, resolve_tokenizer_path
from plugbook.operators.joins import lookup_join
from plugbook.workspace import (
    measure_size,
    new_scratch_path,
    scratch_run,
    materialize_as_parquet,
)

COLUMNS = DOCUMENTS.schema.names


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, recompute `n_chars`, and drop documents that fail the quality rules.

    Null and empty texts are rejected. Nulls in other columns are preserved, and duplicate rows get the same result.
    """
    evaluated_docs = quality.apply_quality_rules(docs, carry=["lang"])
    return (
        evaluated_docs.filter("kept")
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Duplicate rows are kept once. Null and empty texts count as duplicates of each other. A null id is kept
    only if its cluster has no other id, and different texts that tie on the lowest id are all kept.
    """
    keys = ["doc_id", "text_hash"]
    # Materialize first: aggregating in the same plan as the join would stop Spark from splitting a skewed group.
    linked_docs = materialize_as_parquet(
        similarity.jaccard_join(docs, count_links=False).filter("has_links"),
        "linked-documents",
    )
    cluster_members = materialize_as_parquet(
        linked_docs.groupBy(*keys, "class_id").agg(F.count("*").alias("n_rows")),
        "class-members",
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("class_id"))
    is_duplicated = F.col("n_rows") > 1

    # Anti-join on the excluded keys, which are fewer than the retained rows. Only duplicated rows need dropDuplicates.
    hashed_docs = docs.select(*COLUMNS, text_hash("text").alias("text_hash"))
    unique_docs = lookup_join(
        hashed_docs,
        measure_size(
            cluster_members.filter(~is_canonical | is_duplicated).select(*keys)
        ),
        keys,
        "anti",
    )
    duplicated_docs = lookup_join(
        hashed_docs,
        measure_size(
            cluster_members.filter(is_canonical & is_duplicated).select(*keys)
        ),
        keys,
        "semi",
    )
    return unique_docs.unionByName(duplicated_docs.dropDuplicates(keys)).select(
        *COLUMNS
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept. Rows that share an id, including a null id, are kept or dropped together.
    """
    contaminated = decontamination.find_contamination(
        docs, BENCHMARK.read(spark, sf_dir)
    )
    return lookup_join(
        docs.select(*COLUMNS),
        contaminated.select("doc_id").distinct(),
        ["doc_id"],
        "anti",
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms of the same length. All rows and null values are preserved."""
    return pii.pseudonymise(
        docs, get_pseudonym_key(spark), carry=["lang", "source", "n_chars"]
    ).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every document into sequences of token ids. A null or empty text yields only the EOS token."""
    return packing.bucket_sequences(
        packing.split_documents(docs, resolve_tokenizer_path())
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pseudonyms", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared directory.

    Only the final output is retained. Intermediate results contain unpseudonymised text and are deleted
    along with all scratch tables.
    """
    result_path = new_scratch_path(spark, "sequences")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_run(spark):
        docs = DOCUMENTS.read(spark, sf_dir)
        for name, stage in intermediate_stages:
            docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
        result = final_stage(spark, docs, sf_dir)
        result.write.parquet(result_path)
    return spark.read.schema(result.schema).parquet(result_path)
