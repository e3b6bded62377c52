"""Test the glob automaton against regexes and URL verdicts against hand-computed results. All URLs are synthetic."""

from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.globs import GlobAutomaton
from skyledger.llm.url_filter import ALLOW, BLOCK, glob_rule, apply_url_rules, site_rule
from tests.support.compare import collect_sorted
from tests.support.rows import make_df

GLOB_TO_REGEX = {
    "a": "a",
    "é": "é",
    "/": "/",
    "?": "[^/]",
    "*a": "[^/]*a",
    "**": ".*",
    "*/": "[^/]*/",
    r"\*": r"\*",
}


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=6), max_size=40),
    st.lists(st.text("aé/*😀\n", max_size=8), min_size=1, max_size=20),
)
def test_first_match_agrees_with_reference_regexes(patterns, texts):
    regexes = [
        re.compile("".join(map(GLOB_TO_REGEX.get, tokens)), re.DOTALL)
        for tokens in patterns
    ]
    expected = [
        next((i for i, regex in enumerate(regexes) if regex.fullmatch(text)), -1)
        for text in texts
    ]
    assert (
        GlobAutomaton.compile([*map("".join, patterns)])
        .first_match(pa.array(texts))
        .tolist()
        == expected
    )


def test_state_bits_carry_across_words_but_not_across_patterns():
    automaton = GlobAutomaton.compile(["a" * 63, "b", "a" * 200 + "*"])
    assert automaton.first_match(
        pa.array(["a" * 63, "a" * 63 + "b", "a" * 199, "a" * 300])
    ).tolist() == [0, -1, -1, 2]


def test_longest_site_rule_takes_precedence_over_glob_rules(spark, tmp_path):
    cases = {
        "https://WWW.Example.ORG/es/7?x=/y#z": (
            "www.example.org",
            "/es/7",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            BLOCK,
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org/ES/login": ("example.org", "/ES/login", "org/", ALLOW),
        "http://org/\n": ("org", "/\n", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, ALLOW),
        "x://É.example/a.com/de/://b": ("É.example", "/a.com/de/://b", None, ALLOW),
        "://a.example.com/de/": ("a.example.com", "/de/", "com/de/", BLOCK),
        "http://example.net/a/setup.exe": ("example.net", "/a/setup.exe", None, BLOCK),
        "http://ads.example.net/": ("ads.example.net", "/", None, BLOCK),
        "example.org/es/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    make_df(spark, list(enumerate(cases)), "page_id long, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert [
        row[1:5] for row in collect_sorted(queries.url_verdicts(spark, tmp_path))
    ] == list(cases.values())


def test_handles_ties_edge_cases_and_empty_input(spark):
    rules = [
        site_rule(ALLOW, "a.example"),
        site_rule(BLOCK, "example", "/*/"),
        glob_rule(ALLOW, "**end"),
    ]
    urls = [
        *["x://a.example/*/"] * 2,
        "x://b.example/c/",
        f"x://long/{'a' * 20_000}end",
        "",
    ]
    pages = make_df(
        spark,
        [(url, 1, 2, 3, 4) for url in urls],
        "url string, host int, path int, rule int, verdict int",
    )
    expected = [
        ("example/*/", BLOCK),
        ("example/*/", BLOCK),
        (None, BLOCK),
        ("**end", ALLOW),
        (None, BLOCK),
    ]
    assert [
        (row.rule, row.verdict)
        for row in apply_url_rules(pages, rules, default=BLOCK).collect()
    ] == expected
    assert set(collect_sorted(apply_url_rules(pages, []), "verdict")) == {(ALLOW,)}
    assert apply_url_rules(pages.limit(0), rules).collect() == []
