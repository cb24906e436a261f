from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest

from plugbook.llm import queries, sql
from plugbook.llm.datasets import DOCUMENTS
from plugbook.llm.quality import QualityRules, apply_quality_rules
from plugbook.workspace import materialize_as_parquet
from tests.builders import CLUSTER_LIKE_CONF
from tests.llm.corpus import (
    assert_matches_statement,
    replace_random_words,
    random_text,
    table,
)

RANDOM = Random(5)


def make_corpus(spark, rows):
    document_rows = [(doc_id, text, "en", source, 0) for doc_id, text, source in rows]
    return table(spark, document_rows, DOCUMENTS.schema)


def plain_measures(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    result = queries.document_quality(spark, sample_dir)
    assert_matches_statement(
        result, sql.DOCUMENT_QUALITY, documents=DOCUMENTS.read(spark, sample_dir)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_case_texts_match_sql_and_python_references(spark):
    fragments = [
        *"abÉ#\x1c\n\n\t\x0b",
        "字🙂",
        "<|>",
        "a\xa0b",
        "\r\n",
        "  ",
        "a b a b a b a b",
    ]
    texts = [
        " ".join(RANDOM.choices(fragments, k=RANDOM.randrange(60))) for _ in range(150)
    ]
    texts += [
        None,
        "",
        " \n ",
        "a " * 8,
        "a " * 9,
        "a b " * 30_000 + random_text(RANDOM, 30_000),
    ]
    documents_df = make_corpus(
        spark,
        [
            (doc_id, text, RANDOM.choice(["hot", "hot", None]))
            for doc_id, text in enumerate(texts)
        ],
    )
    quality_df = materialize_as_parquet(
        apply_quality_rules(documents_df).drop("source", "text"), "judged"
    )
    assert_matches_statement(quality_df, sql.DOCUMENT_QUALITY, documents=documents_df)
    assert [row[1:7] for row in sorted(quality_df.collect())] == list(
        map(plain_measures, texts)
    )


def test_removes_boilerplate_only_from_hosts_that_repeat_it(spark):
    bodies = [random_text(RANDOM, 30) for _ in range(7)]
    rows = [
        (n, f"Page {n}: all rights  RESERVED\n{body}\n---", "shop")
        for n, body in enumerate(bodies[:5])
    ]
    rows += [
        (5, f"page all rights reserved\n{bodies[5]}", "blog"),
        (6, f"Page, all rights reserved.\n{random_text(RANDOM, 17)}", "shop"),
        *[(7, bodies[6], "shop")] * 9,
        (None, None, None),
    ]
    result = apply_quality_rules(make_corpus(spark, rows), carry=["lang"]).collect()
    assert len(result) == len(rows) and {row.lang for row in result} == {"en"}
    by_id = {row.doc_id: row for row in result}
    assert [(by_id[n].text, by_id[n].kept) for n in range(5)] == [
        (f"{body}\n---", True) for body in bodies[:5]
    ]
    assert (by_id[5].text, by_id[7].text, by_id[7].kept) == (
        rows[5][1],
        bodies[6],
        True,
    )
    assert (by_id[6].base_failed, by_id[6].depleted, by_id[6].kept) == (
        False,
        True,
        False,
    )
    assert (by_id[None].text, by_id[None].n_words, by_id[None].kept) == (None, 0, False)


def test_line_is_removed_only_above_max_line_share(spark):
    documents_df = make_corpus(
        spark,
        [
            (n, "shared line\n" * (n < 5) + random_text(RANDOM, 25), "host")
            for n in range(20)
        ],
    )
    for share, expected_count in ((0.24, 5), (0.25, 0)):
        quality_df = apply_quality_rules(
            documents_df, QualityRules(max_line_share=share)
        )
        assert quality_df.filter("n_removed_lines = 1").count() == expected_count


@pytest.mark.parametrize(
    "settings", [{}, CLUSTER_LIKE_CONF], ids=["broadcast", "salted"]
)
def test_removes_long_repeated_lines_but_keeps_rare_short_ones_on_large_host(
    spark, configure, settings
):
    configure(settings)
    # The notices are synthetic. Each appears in 5 of 1,200 documents, which is below max_line_share.
    notices = {
        0: "Sign up now",
        1: "字" * 21,
        2: random_text(RANDOM, 40),
        3: "Thank you",
    }
    bodies = [random_text(RANDOM, 25) for _ in range(1200)]
    texts = [
        f"{notices[n // 5]}\n{body}\n\n{notices[n // 5]}" if n < 20 else body
        for n, body in enumerate(bodies)
    ]
    texts[20:24] = [f"Only four texts have this\n{body}" for body in bodies[20:24]]
    documents_df = make_corpus(
        spark, [(n, text, "large") for n, text in enumerate(texts)]
    )
    quality_df = apply_quality_rules(documents_df)
    result = quality_df.orderBy("doc_id").collect()
    # The long notice makes up most of five documents, so the first of them is kept intact.
    assert [row.text for row in result] == [
        texts[n] if n == 10 else f"{bodies[n]}\n" for n in range(15)
    ] + texts[15:]
    assert [row.doc_id for row in result if row.depleted] == list(range(11, 15))
    assert_matches_statement(
        quality_df.drop("source", "text"), sql.DOCUMENT_QUALITY, documents=documents_df
    )


@pytest.mark.parametrize("versions", [5, 500])
def test_keeps_one_article_version_intact(spark, versions):
    rng = Random(versions)
    lines = [random_text(rng, 30) for _ in range(20)]

    def make_version(version: int) -> str:
        edited_lines = [
            replace_random_words(rng, line, 1) if index == version % 20 else line
            for index, line in enumerate(lines)
        ]
        return "\n".join([f"Viewed {version} times", *edited_lines])

    rows = [(version, make_version(version), "news") for version in range(versions)]
    kept_df = (
        apply_quality_rules(make_corpus(spark, rows))
        .filter("kept")
        .select("doc_id", "text", "source")
    )
    assert kept_df.collect() == rows[:1]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_text_is_not_shuffled_when_dropped_from_output(spark, capsys):
    documents_df = materialize_as_parquet(
        make_corpus(
            spark, [(doc_id, f"Sign up now\n{doc_id}", "a") for doc_id in range(6)]
        ),
        "corpus",
    )
    apply_quality_rules(documents_df).drop("text").explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )


def test_empty_input_and_column_name_collision(spark):
    with pytest.raises(ValueError, match="text_hash"):
        apply_quality_rules(make_corpus(spark, []), carry=["text_hash"])
    assert apply_quality_rules(make_corpus(spark, [])).collect() == []
