"""Queries that run the operators with default parameters on the datasets in a data directory."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugbook.llm import (
    bpe,
    decontamination,
    language,
    packing,
    pii,
    quality,
    sharding,
    similarity,
    urls,
    warc,
)
from plugbook.llm.datasets import BENCHMARK, DOCUMENTS, PAGES
from plugbook.llm.expressions import to_utf8_bytes
from plugbook.workspace import new_scratch_path

log = logging.getLogger(__name__)

# Allow and block rules for the crawl, as (verdict, host, path).
URL_RULES = (
    (urls.ALLOW, "org", "/"),
    (urls.BLOCK, "example.org", "/es/"),
    (urls.BLOCK, "example.org", "/en/1"),
    (urls.ALLOW, "com", "/fr/"),
    (urls.BLOCK, "com", "/de/"),
)
# Spark redacts the values of config keys that contain "secret".
PSEUDONYM_KEY_SETTING = "spark.plugbook.pseudonymSecret"
# For demos only: this key is public, so anyone can reverse the pseudonyms generated with it.
DEMO_PSEUDONYM_KEY = "plugbook-trial-key"
# Vocabulary files for a byte-level BPE and for a lowercase BPE with end-of-word markers.
BYTE_BPE_FILE = "byte_bpe_50k.json"
WORD_BPE_FILE = "word_bpe_49k.json"


def get_pseudonym_key(spark: SparkSession) -> str:
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_PSEUDONYM_KEY)
    if key == DEMO_PSEUDONYM_KEY:
        log.warning(
            "Anyone can undo pseudonyms made with the public trial key. Set %s.",
            PSEUDONYM_KEY_SETTING,
        )
    return key


def resolve_tokenizer_path(
    tokenizer_dir: str | None = None, name: str = BYTE_BPE_FILE
) -> str:
    """Return the path of the vocabulary file `name` in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain benchmark items and list the matching items."""
    return decontamination.flag_contaminated_documents(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of at most 64 MiB of text, then read back each document's shard assignment."""
    output_dir = new_scratch_path(spark, "shards")
    passthrough_cols = [name for name in DOCUMENTS.schema.names if name != "doc_id"]
    sharded = sharding.assign_shards(
        DOCUMENTS.read(spark, data_dir), carry=passthrough_cols
    )
    sharding.write_shards(sharded, output_dir)
    return (
        spark.read.schema(sharded.schema)
        .parquet(output_dir)
        .select(*sharded.drop(*passthrough_cols).columns)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read back the record metadata."""
    output_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        PAGES.read(spark, data_dir).withColumn("payload", to_utf8_bytes("html")),
        output_dir,
    )
    records = warc.resolve_revisits(
        warc.read_archives(spark, output_dir), with_payload=False
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page using a text model fitted on the documents."""
    model = language.fit_text_model(DOCUMENTS.read(spark, data_dir))
    return language.identify_languages(PAGES.read(spark, data_dir), model)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents."""
    return similarity.jaccard_join(DOCUMENTS.read(spark, data_dir)).drop("text_hash")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk with its assigned sequence and a checksum in place of its token ids."""
    chunks = packing.split_documents(
        DOCUMENTS.read(spark, data_dir), resolve_tokenizer_path()
    )
    with_checksums = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.bucket_sequences(with_checksums)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate counts and whether it passes the filters."""
    return quality.apply_quality_rules(DOCUMENTS.read(spark, data_dir)).drop(
        "source", "text"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching URL rule and its verdict for each page."""
    return urls.apply_url_rules(
        PAGES.read(spark, data_dir), urls.create_rules_df(spark, URL_RULES)
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms and count the replacements by type."""
    return pii.pseudonymise(DOCUMENTS.read(spark, data_dir), get_pseudonym_key(spark))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(name=WORD_BPE_FILE)
    encoded = bpe.encode_texts(
        DOCUMENTS.read(spark, data_dir), tokenizer_path
    ).withColumns(
        {
            "n_tokens": F.array_size("ids").cast("long"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("ids").cast("array<string>"), " "), 256
            ),
        }
    )
    passthrough_cols = ["doc_id", "n_tokens", "ids_sha256"]
    decoded = bpe.decode_ids(
        encoded, tokenizer_path, keys=[*passthrough_cols, "n_merged"]
    )
    return decoded.select(
        *passthrough_cols, F.sha2("text", 256).alias("decoded_sha256"), "n_merged"
    )
