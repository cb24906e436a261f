"""Identify the language of web pages from their text, HTML markup and URL."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugbook.llm.arrays import (
    SLICE_BYTES,
    WordTokenizer,
    decoded,
    to_list_array,
    slice_batches,
    rolling_hashes,
)
from plugbook.llm.expressions import let, expand_struct_once, url_host, to_utf8_bytes
from plugbook.llm.tasks import map_batches
from plugbook.operators.joins import lookup_join
from plugbook.workspace import measure_size, materialize_as_parquet

# Character trigrams are hashed into 2**BUCKET_BITS buckets per language to bound the model size.
GRAM, BUCKET_BITS = 3, 16
MAX_LANGUAGES = 256

_SMOOTHING = 0.1
_NON_VISIBLE_HTML_PATTERN = re.compile(
    r"<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^<>]*>",
    re.DOTALL | re.IGNORECASE,
)
_HTML_LANG_PATTERN = re.compile(
    r"""<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    re.IGNORECASE | re.ASCII,
)
# Matches a TLD, or a common second-level domain under a country-code TLD, such as co.uk.
_PUBLIC_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)"
_URL_LEVELS = ("suffix", "domain", "host")


class TextModel(NamedTuple):
    languages: list[str]
    # Log probability of each bucket, with one row per language.
    log_probabilities: np.ndarray


@dataclass(frozen=True)
class FusionConfig:
    # Pseudo-count, in pages, given to the parent level when smoothing a suffix, domain or host prior.
    prior_strength: float = 5.0
    # Prior probability that a declared language is correct, and that prior's pseudo-count in pages.
    markup_accuracy: float = 0.9
    markup_strength: float = 20.0


def fit_text_model(documents: DataFrame) -> TextModel:
    """Fit a naive Bayes model on the character trigrams of all `documents` (`text`, `lang`).

    Trigrams are counted per task, and only the aggregated counts are collected to the driver.
    Unlabelled rows are skipped, null texts are treated as empty, duplicate rows are counted each
    time, and extra columns are ignored. If there is no text, the model has no languages.
    """
    labelled_df = documents.filter(F.col("lang").isNotNull()).select(
        "lang", to_utf8_bytes("text").alias("text")
    )
    counts = map_batches(
        labelled_df, _count_trigrams, "lang string, bucket int, grams long"
    ).groupBy("lang", "bucket")
    counts = materialize_as_parquet(
        counts.agg(F.sum("grams").alias("grams")), "trigrams"
    )
    languages = sorted(
        row.lang for row in counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The documents have more than {MAX_LANGUAGES} languages")
    count_matrix = np.full((len(languages), 1 << BUCKET_BITS), _SMOOTHING)
    lang_idx = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    rows, buckets, trigram_counts = (
        column.to_numpy()
        for column in counts.select(lang_idx, "bucket", "grams").toArrow().columns
    )
    count_matrix[rows, buckets] += trigram_counts
    return TextModel(
        languages,
        np.log(count_matrix / count_matrix.sum(axis=1, keepdims=True)).astype(
            np.float32
        ),
    )


def identify_languages(
    pages_df: DataFrame, model: TextModel, config: FusionConfig = FusionConfig()
) -> DataFrame:
    """Predict the most probable language of each page in `pages_df` (`page_id`, `url`, `html`).

    The posterior is the product of the visible text's likelihood, the likelihood of the declared
    `lang` attribute, and the host prior. The last two are estimated by summing the text-only
    predictions (votes) of all pages. Priors are smoothed hierarchically: host towards domain, domain
    towards public suffix, and suffix towards the whole crawl. Each page's own vote is excluded from
    its group's counts (leave-one-out). As a result, frequently incorrect declarations are
    down-weighted, and short pages tend towards the language of their site.

    Returns `page_id`, `lang`, its `confidence`, the text-only prediction `text_lang`, the
    `declared_lang` and the `host`. Null or empty pages are classified from the remaining signals and
    contribute no votes. A null URL gives an empty host. Long pages are not truncated, and ties are
    broken alphabetically by language. Null IDs are passed through, duplicate rows are counted each
    time, extra columns are ignored, and empty input gives empty output. A model with no languages
    predicts null.
    """
    host = F.regexp_replace(url_host("url"), r"^.*@|\.?(?::\d*)?\z", "")
    input_df = pages_df.select(
        F.col("page_id").cast("long"),
        host.alias("host"),
        to_utf8_bytes("html").alias("html"),
    )
    schema = "page_id long, host string, declared string, log_likelihood array<double>, vote array<double>"
    scored_df = materialize_as_parquet(
        map_batches(input_df, partial(_score_pages, model), schema), "evidence"
    )

    num_languages = len(model.languages)
    vote_sum = _double_array(
        [F.sum(F.col("vote")[index]) for index in range(num_languages)]
    ).alias("vote")
    # Votes are partially aggregated before the shuffle by host, so large hosts do not cause skew.
    votes_df = materialize_as_parquet(
        scored_df.groupBy("host", "declared").agg(vote_sum), "votes"
    )
    global_counts = (
        np.array([vote or 0.0 for vote in votes_df.agg(vote_sum).first()[0]]) + 1
    )
    global_prior = _double_array(
        [F.lit(float(prob)) for prob in global_counts / global_counts.sum()]
    )

    hosts_df = (
        votes_df.groupBy("host")
        .agg(vote_sum)
        .withColumns(
            {
                "suffix": F.regexp_extract(
                    "host", rf"(?:^|\.)({_PUBLIC_SUFFIX_PATTERN})\z", 1
                ),
                "domain": F.regexp_extract(
                    "host", rf"(?:^|\.)([^.]+\.{_PUBLIC_SUFFIX_PATTERN})\z", 1
                ),
            }
        )
    )
    hosts_df = materialize_as_parquet(hosts_df, "hosts")
    sites_df = hosts_df.withColumnRenamed("vote", "host_votes")
    for level in _URL_LEVELS[:-1]:
        level_votes_df = (
            hosts_df.groupBy(level)
            .agg(vote_sum)
            .withColumnRenamed("vote", f"{level}_votes")
        )
        sites_df = lookup_join(sites_df, level_votes_df, [level])
    declared_votes_df = (
        votes_df.groupBy("declared")
        .agg(vote_sum)
        .withColumnRenamed("vote", "declared_votes")
    )
    sites_df = measure_size(
        materialize_as_parquet(sites_df.drop(*_URL_LEVELS[:-1]), "sites")
    )
    joined_df = lookup_join(
        lookup_join(scored_df, sites_df, ["host"]), declared_votes_df, ["declared"]
    )

    languages = F.lit(model.languages).cast("array<string>")
    scores = _log_posterior(languages, global_prior, config)
    has_text = F.array_max("vote") > 0
    return joined_df.select(
        "*",
        expand_struct_once(
            let(scores, lambda log_scores: _predict_language(log_scores, languages))
        ),
    ).select(
        "page_id",
        "lang",
        "confidence",
        F.when(has_text, _argmax_language(F.col("vote"), languages)).alias("text_lang"),
        F.col("declared").alias("declared_lang"),
        "host",
    )


def _double_array(values: Sequence[Column]) -> Column:
    return F.array(*values).cast("array<double>")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _smooth_votes(votes_col: str, prior: Column, strength: float) -> Column:
    """Return the Dirichlet posterior mean given the group's votes in `votes_col`, excluding the page's own vote."""

    def normalise(counts: Column) -> Column:
        return let(
            _array_sum(counts),
            lambda total: F.transform(counts, lambda count: count / total),
        )

    other_votes = F.zip_with(
        votes_col,
        "vote",
        lambda group_vote, page_vote: F.greatest(group_vote - page_vote, F.lit(0.0)),
    )
    return let(
        F.zip_with(other_votes, prior, lambda count, prob: count + strength * prob),
        normalise,
    )


def _log_posterior(
    languages: Column, global_prior: Column, config: FusionConfig
) -> Column:
    prior = global_prior
    for level in _URL_LEVELS:
        prior = _smooth_votes(f"{level}_votes", prior, config.prior_strength)

    # By Bayes' rule, P(declared | language) is proportional to P(language | declared) / P(language).
    declared = F.col("declared")
    accuracy = F.when(
        F.array_contains(languages, declared), config.markup_accuracy
    ).otherwise(0.0)
    one_hot = F.transform(
        languages, lambda language: (language == declared).cast("double")
    )
    markup_prior = F.zip_with(
        one_hot,
        global_prior,
        lambda is_declared, prob: accuracy * is_declared + (1 - accuracy) * prob,
    )
    markup_posterior = _smooth_votes(
        "declared_votes", markup_prior, config.markup_strength
    )
    prob_given_markup = F.when(declared.isNull(), global_prior).otherwise(
        markup_posterior
    )
    markup_ratio = F.zip_with(
        prob_given_markup,
        global_prior,
        lambda conditional, marginal: conditional / marginal,
    )
    context_scores = F.zip_with(
        prior, markup_ratio, lambda prob, ratio: F.log(prob * ratio)
    )
    return F.zip_with(
        "log_likelihood",
        context_scores,
        lambda text_score, context_score: text_score + context_score,
    )


def _argmax_language(scores: Column, languages: Column) -> Column:
    return F.get(
        languages, (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
    )


def _predict_language(log_scores: Column, languages: Column) -> Column:
    sum_exp = let(
        F.array_max(log_scores),
        lambda max_score: _array_sum(
            F.transform(log_scores, lambda score: F.exp(score - max_score))
        ),
    )
    return F.struct(
        _argmax_language(log_scores, languages).alias("lang"),
        F.try_divide(F.lit(1.0), sum_exp).alias("confidence"),
    )


def _hash_trigrams(tokenizer: WordTokenizer, text: str) -> Iterator[np.ndarray]:
    """Yield chunks of bucket indices for trigrams centred on a letter. All separators are treated as equal."""
    padded = f" {text} "
    for start in range(0, len(text), SLICE_BYTES):
        letters = tokenizer.letters(padded[start : start + SLICE_BYTES + GRAM - 1])
        yield (
            rolling_hashes(letters, GRAM)[letters[1:-1] != 0] >> (64 - BUCKET_BITS)
        ).astype(np.intp)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush_counts(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        while counts:
            language, trigram_counts = counts.popitem()
            buckets = np.flatnonzero(trigram_counts).astype(np.int32)
            languages = pa.repeat(language, len(buckets))
            yield pa.record_batch(
                {"lang": languages, "bucket": buckets, "grams": trigram_counts[buckets]}
            )

    tokenizer = WordTokenizer()
    counts = defaultdict(partial(np.zeros, 1 << BUCKET_BITS, np.int64))
    for batch in slice_batches(batches, "text"):
        texts_by_language = defaultdict(list)
        for language, text in zip(batch["lang"].to_pylist(), decoded(batch["text"])):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            for buckets in _hash_trigrams(tokenizer, " ".join(texts)):
                counts[language] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
            if len(counts) > MAX_LANGUAGES:
                yield from flush_counts(counts)
    yield from flush_counts(counts)


def _score_pages(
    model: TextModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = WordTokenizer()
    for batch in slice_batches(batches, "html"):
        pages = decoded(batch["html"])
        log_likelihoods = np.zeros((len(pages), len(model.languages)))
        for row, page in zip(log_likelihoods, pages):
            for buckets in _hash_trigrams(
                tokenizer, html.unescape(_NON_VISIBLE_HTML_PATTERN.sub(" ", page))
            ):
                # Each character appears in three trigrams, so divide to avoid counting them as independent evidence.
                row += (
                    model.log_probabilities.take(buckets, axis=1).sum(
                        axis=1, dtype=np.float64
                    )
                    / GRAM
                )
        exp_scores = np.exp(
            log_likelihoods
            - log_likelihoods.max(axis=1, keepdims=True, initial=-np.inf)
        )
        votes = (
            exp_scores
            / exp_scores.sum(axis=1, keepdims=True)
            * log_likelihoods.any(axis=1, keepdims=True)
        )
        declared = [
            match[1].lower() if match else None
            for match in map(_HTML_LANG_PATTERN.search, pages)
        ]
        list_lengths = [len(model.languages)] * len(pages)
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "host": batch["host"],
                "declared": pa.array(declared, pa.string()),
                "log_likelihood": to_list_array(log_likelihoods.ravel(), list_lengths),
                "vote": to_list_array(votes.ravel(), list_lengths),
            }
        )
