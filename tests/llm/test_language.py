"""Tests for language identification. The languages "aa" and "zz" are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plugbook.llm.datasets import DOCUMENTS, PAGES
from plugbook.llm.language import fit_text_model, identify_languages
from tests.llm.corpus import random_text, table

RANDOM = Random(8)
LETTERS = {"aa": "abcdefgh", "zz": "stuvwxyz"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text(RANDOM, 3000, alphabet), lang)
        for lang, alphabet in LETTERS.items()
    ]
    return fit_text_model(
        table(
            spark,
            [*rows, (None, "aa"), ("unlabelled", None)],
            "text string, lang string",
        )
    )


def make_page(lang: str | None, declared_lang: str | None = None) -> str:
    body = random_text(RANDOM, 30, LETTERS[lang]) if lang else ""
    return (
        f"<html lang='{declared_lang}-XX'><p>{body}</p>"
        if declared_lang
        else f"<p>{body}</p>"
    )


def identify_pages(spark, model, rows) -> dict:
    result = identify_languages(table(spark, rows, PAGES.schema), model).collect()
    assert len(result) == len(rows)
    return {row.page_id: row for row in result}


def test_identifies_held_out_documents_from_text(spark, sample_dir):
    sample_df = DOCUMENTS.read(spark, sample_dir)
    holdout_df = sample_df.filter("doc_id % 4 = 0")
    pages_df = holdout_df.select(
        F.col("doc_id").alias("page_id"),
        F.col("source").alias("url"),
        F.col("text").alias("html"),
    )
    fitted_model = fit_text_model(sample_df.filter("doc_id % 4 > 0"))
    predictions = dict(
        identify_languages(pages_df, fitted_model).select("page_id", "lang").collect()
    )
    assert sum(
        predictions[row.doc_id] == row.lang for row in holdout_df.collect()
    ) >= 0.98 * len(predictions)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_page_without_text_falls_back_to_host_then_domain_then_suffix(spark, model):
    host_langs = {
        "www.one.test": "aa",
        "zz.one.test": "zz",
        "blog.one.test": "aa",
        "two.co.zz": "zz",
        "big.example": "aa",
    }
    rows = [
        (-1, f"http://{host}/", make_page(lang))
        for host, lang in host_langs.items()
        for _ in range(20)
    ]
    expected = {
        "ZZ.one.test:8080": "zz",
        "new.one.test": "aa",
        "other.co.zz": "zz",
        "other.zz": "aa",
    }
    predictions = identify_pages(
        spark,
        model,
        rows
        + [(i, f"http://{host}/", make_page(None)) for i, host in enumerate(expected)],
    )
    assert [
        (predictions[i].lang, predictions[i].text_lang) for i in range(len(expected))
    ] == [(lang, None) for lang in expected.values()]


def test_declared_language_is_weighted_by_its_accuracy_in_the_crawl(spark, model):
    correctly_labeled = [
        (-1, "http://a.test/", make_page(lang, lang))
        for lang in LETTERS
        for _ in range(60)
    ]
    target_pages = [
        (1, "http://b.test/", make_page(None, "zz")),
        (2, "http://b.test/", make_page("aa", "zz")),
    ]
    predictions = identify_pages(spark, model, correctly_labeled + target_pages)
    assert (predictions[1].lang, predictions[1].declared_lang, predictions[2].lang) == (
        "zz",
        "zz",
        "aa",
    ) and predictions[1].confidence > 0.9
    mislabeled = [(-1, "http://a.test/", make_page("aa", "zz"))] * 300
    assert (
        identify_pages(spark, model, correctly_labeled + mislabeled + target_pages)[
            1
        ].lang
        == "aa"
    )


def test_fused_posterior_matches_reference_implementation(spark, model):
    """Pages with text are unambiguous, so each counts as one vote. Only pages without text are checked."""
    rng, langs = Random(1), list(LETTERS)
    hosts = [
        (subdomain, domain, suffix)
        for subdomain in "ab"
        for domain in "cd"
        for suffix in ("test", "example")
    ]
    crawl = [(rng.choice(hosts), *rng.choices([*langs, None], k=2)) for _ in range(90)]
    rows = [
        (i, f"http://{'.'.join(host)}/", make_page(lang, declared_lang))
        for i, (host, lang, declared_lang) in enumerate(crawl)
    ]
    predictions = identify_pages(spark, model, rows)

    def smoothed_probs(pages: list[tuple], prior: np.ndarray) -> np.ndarray:
        counts = (
            np.array(
                [sum(lang == candidate for _, lang, _ in pages) for candidate in langs]
            )
            + prior
        )
        return counts / counts.sum()

    global_prior = smoothed_probs(crawl, np.ones(2))
    for page_id, (host, _, declared_lang) in [
        entry for entry in enumerate(crawl) if entry[1][1] is None
    ]:
        posterior = global_prior
        for num_labels in (1, 2, 3):
            posterior = smoothed_probs(
                [page for page in crawl if page[0][-num_labels:] == host[-num_labels:]],
                5 * posterior,
            )
        if declared_lang:
            declared_prior = 0.9 * np.equal(langs, declared_lang) + 0.1 * global_prior
            posterior = (
                posterior
                * smoothed_probs(
                    [page for page in crawl if page[2] == declared_lang],
                    20 * declared_prior,
                )
                / global_prior
            )
        assert predictions[page_id][1:3] == (
            langs[posterior.argmax()],
            pytest.approx(posterior.max() / posterior.sum()),
        )


def test_handles_edge_case_rows(spark, model):
    hidden_html = f"<script>{random_text(RANDOM, 500, LETTERS['aa'])}</script><!-- {random_text(RANDOM, 500, LETTERS['aa'])} -->"
    long_html = (
        random_text(RANDOM, 1000, LETTERS["aa"])
        + " "
        + random_text(RANDOM, 200_000, LETTERS["zz"])
        + "<" * 100_000
    )
    predictions = identify_pages(
        spark,
        model,
        [
            (1, None, hidden_html + make_page("zz")),
            (None, "junk", make_page("aa")),
            (2, "", long_html),
        ],
    )
    assert [predictions[page_id].lang for page_id in (1, None, 2)] == ["zz", "aa", "zz"]
    tied_predictions = identify_pages(
        spark, model, [(1, None, None), (1, None, None), (2, "", "")]
    )
    assert {
        (row.lang, row.confidence, row.host) for row in tied_predictions.values()
    } == {("aa", 0.5, "")}


def test_handles_empty_inputs(spark, model):
    assert identify_pages(spark, model, []) == {}
    empty_model = fit_text_model(table(spark, [], "text string, lang string"))
    assert (
        identify_pages(
            spark, empty_model, [(1, "http://a.test/", make_page("aa", "aa"))]
        )[1].lang
        is None
    )
