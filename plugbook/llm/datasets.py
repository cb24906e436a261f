"""Schemas for the text datasets in a data directory. Only the columns listed here are read."""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructType

from plugbook.sources.datasets import Dataset


def _make_dataset(name: str, **columns) -> Dataset:
    schema = StructType()
    for column, data_type in columns.items():
        schema.add(column, data_type)
    return Dataset(name, schema)


_LONG, _TEXT = LongType(), StringType()

# The text corpus. `source` is the host that a document came from.
DOCUMENTS = _make_dataset(
    "documents", doc_id=_LONG, text=_TEXT, lang=_TEXT, source=_TEXT, n_chars=_LONG
)
# Raw crawled web pages.
PAGES = _make_dataset("pages", page_id=_LONG, url=_TEXT, html=_TEXT)
# Evaluation items that must be excluded from the training data.
BENCHMARK = _make_dataset("benchmark", item_id=_LONG, text=_TEXT)
# Conversations, one row per turn.
CONVERSATIONS = _make_dataset(
    "conversations", conv_id=_LONG, turn=_LONG, role=_TEXT, text=_TEXT
)
