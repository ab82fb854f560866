"""Tests for URL classification, comparing the wildcard automaton with per-rule regex matching."""

import re

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.gyms import assert_same_rows, values
from tests.llm.corpora import make_dataframe
from turnstile.llm import queries
from turnstile.llm.urls import Rule, WildcardAutomaton, classify_urls
from turnstile.plain_sql import plain_sql

PAGE_SCHEMA = "page_id long, url string"


def matches_rule(rule: Rule, host: str, path: str) -> bool:
    def glob_to_regex(glob):
        return "".join({"*": ".*", "?": "."}.get(c, re.escape(c)) for c in glob)

    host_match = re.fullmatch(rf"(.*\.)?{glob_to_regex(rule.host)}", host)
    return bool(host_match and re.match(glob_to_regex(rule.path), path))


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.text("ab.*?", max_size=5), st.text("/aé*?", max_size=5)),
        max_size=8,
    ),
    st.lists(
        st.tuples(st.text("ab.c", max_size=6), st.text("/aéz*", max_size=6)), min_size=1
    ),
    st.integers(0, 130),
)
def test_finds_first_matching_rule_across_machine_word_boundaries(globs, urls, padding):
    rules = [
        Rule("block", "x" * (padding + 1)),
        *(Rule("block", *glob) for glob in globs),
    ]
    expected = [
        next((n for n, rule in enumerate(rules) if matches_rule(rule, *url)), -1)
        for url in urls
    ]
    actual = WildcardAutomaton(rules).first_fits(
        [f"?.{host}#{path}" for host, path in urls]
    )
    assert actual.tolist() == expected


def test_classifies_edge_case_urls(spark):
    long_path = "/es/" + "x" * 100_000
    cases = [
        (
            "http://WWW.Example.ORG/es/1?a=b",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/#/es/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://É.net/a.com/de/://x", "É.net", "/a.com/de/://x", None, "allow"),
        ("://com/de/\n", "com", "/de/\n", "com/de/", "block"),
        (
            f"ftp://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = make_dataframe(
        spark, [(min(n, 9), case[0]) for n, case in enumerate(cases)], PAGE_SCHEMA
    )
    classified_df = classify_urls(
        pages_df.withColumnRenamed("key", "HOST"), queries.URL_RULES
    )
    assert values(classified_df, "url", "host", "path", "rule", "verdict") == cases


def test_ties_defaults_and_empty_input(spark):
    pages_df = make_dataframe(spark, [(1, "x://a.b/c"), (2, "x://z/")], PAGE_SCHEMA)
    tied_rules = [Rule("allow", "a.b", "/c"), Rule("block", "?.B", "/*")]
    assert values(classify_urls(pages_df, tied_rules), "verdict") == ["block", "allow"]
    assert values(classify_urls(pages_df, [], default="block"), "verdict") == [
        "block",
        "block",
    ]
    assert (
        classify_urls(make_dataframe(spark, [], PAGE_SCHEMA), tied_rules).collect()
        == []
    )
    with pytest.raises(ValueError):
        classify_urls(pages_df, [Rule("maybe", "a")])


def test_sample_verdicts(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = (
            connection.sql(plain_sql(queries.url_verdicts)).to_arrow_table().to_pylist()
        )
    assert_same_rows(queries.url_verdicts(spark, sample_dir), expected)
