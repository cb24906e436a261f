from __future__ import annotations

import re
from itertools import product

import pytest

from plugbook.llm import queries, sql
from plugbook.llm.datasets import PAGES
from plugbook.llm.urls import RULE_SCHEMA, apply_url_rules
from tests.comparison import assert_same_rows
from tests.llm.corpus import assert_matches_statement, table

HOSTS = [
    "",
    *"org Example.ORG a.b.example.org notexample.org x.com example.org:80 É.org org. .org".split(),
]
PATHS = [
    "",
    "/",
    "/es",
    "/es/",
    "/ES/",
    "/en/1",
    "/en/19?x=/de/",
    "/fr/#top",
    "/de/a://b",
    "?q=/es/",
    "/en/2\n",
]


def make_pages(spark, rows):
    return table(spark, [(page_id, url, None) for page_id, url in rows], PAGES.schema)


def collect_url_verdicts(spark, rows, rules, **options) -> list:
    return apply_url_rules(
        make_pages(spark, rows), table(spark, rules, RULE_SCHEMA), **options
    ).collect()


def reference_url_verdict(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (domain + path_prefix, verdict)
        for verdict, domain, path_prefix in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir)
    assert_matches_statement(
        result, sql.URL_VERDICTS, pages=PAGES.read(spark, sample_dir)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "prefix_bits", [32, 1], ids=["usual prefixes", "colliding prefixes"]
)
def test_edge_case_urls_match_sql_and_python_references(spark, prefix_bits):
    urls = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
    urls += [
        None,
        "",
        "example.org/es/",
        "://",
        f"http://{'a.' * 50_000}example.org/es/{'b/' * 50_000}",
    ]
    pages_df = make_pages(spark, enumerate(urls))
    result = apply_url_rules(
        pages_df, table(spark, queries.URL_RULES, RULE_SCHEMA), prefix_bits=prefix_bits
    )
    assert_matches_statement(result, sql.URL_VERDICTS, pages=pages_df)
    assert_same_rows(
        result.collect(),
        [(page_id, *reference_url_verdict(url)) for page_id, url in enumerate(urls)],
    )


def test_handles_ties_edge_case_rules_and_duplicate_rows(spark):
    rules = [
        *[("allow", "a.test", "/x")] * 2,
        ("block", "test", "/x/1"),
        ("allow", "b.test", "/y"),
        ("allow", "test", "/y/1"),
        (None, "C.Test", None),
        ("block", None, "/"),
    ]
    rows = [
        (1, "h://a.test/x/1"),
        (1, "h://a.test/x/1"),
        (2, "h://b.test/y/1"),
        (None, "h://c.test"),
        (3, "h://d/"),
    ]
    expected = [
        (1, "a.test", "/x/1", "test/x/1", "block"),
        (2, "b.test", "/y/1", "b.test/y", "allow"),
        (None, "c.test", "", "c.test", "block"),
        (3, "d", "/", None, "allow"),
    ]
    assert_same_rows(collect_url_verdicts(spark, rows, rules), expected)


def test_empty_tables(spark):
    assert collect_url_verdicts(spark, [], queries.URL_RULES) == []
    assert collect_url_verdicts(spark, [(1, "h://org/")], [], default="block") == [
        (1, "org", "/", None, "block")
    ]
