from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.helpers import assert_leading_columns_match_sql, get_final_plan
from tillhouse.llm import queries
from tillhouse.llm.url_filter import UrlRule, WildcardAutomaton, apply_url_rules
from tillhouse.plain_sql import statement

RULES = [*queries.SITE_RULES, *queries.WILDCARD_RULES]


def path_strategy(alphabet: str):
    return st.just("") | st.text(alphabet, max_size=5).map("/".__add__)


def matches_rule(rule: UrlRule, host: str, path: str) -> bool:
    def glob_to_regex(glob: str) -> str:
        return re.escape(glob).replace(r"\*", ".*").replace(r"\?", ".")

    host_match = re.fullmatch(rf"(.*\.)?{glob_to_regex(rule.host)}", host)
    return bool(host_match and re.match(glob_to_regex(rule.path), path))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("aé.*?", min_size=1, max_size=6), path_strategy("aé/*?")),
        max_size=30,
    ),
    st.lists(
        st.tuples(st.text("aé.😀", max_size=7), path_strategy("aé/*😀")),
        min_size=1,
        max_size=12,
    ),
)
def test_automaton_matches_regex_reference(patterns, urls):
    rules = [UrlRule("block", *pattern) for pattern in patterns]
    actual = WildcardAutomaton(rules).first_matches(
        pa.array(["/".join(url) for url in urls])
    )
    expected = [
        [*(matches_rule(rule, *url) for rule in rules), True].index(True)
        for url in urls
    ]
    assert list(actual) == expected


def test_multiword_automaton_matches_every_rule():
    automaton = WildcardAutomaton(
        [UrlRule("block", f"site{n}.*", "/?/") for n in range(500)]
    )
    urls = pa.array([f"www.site{n}.net//a/b" for n in range(501)])
    assert automaton.words > 100
    assert list(automaton.first_matches(urls)) == list(range(501))


def test_handles_edge_case_urls_duplicates_and_column_name_collisions(frame):
    long_path = "/" + "x" * 20_000 + "/cgi-bin/"
    cases = [
        (None, "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (
            "http://A.Example.ORG/es/x?q=/",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/#/es/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://É.net/x.com/de/", "É.net", "/x.com/de/", None, "allow"),
        (
            "ftp://com/de/\nhttp://x.org/",
            "com",
            "/de/\nhttp://x.org/",
            "com/de/",
            "block",
        ),
        ("http://spam.org/", "spam.org", "/", "org/", "allow"),
        ("http://myspam.net", "myspam.net", "", "*spam*", "block"),
        ("http://myspam.net", "myspam.net", "", "*spam*", "block"),
        (f"http://a.net{long_path}", "a.net", long_path, "*/*cgi-bin/", "block"),
    ]
    pages_df = frame(
        [(case[0], 7, 8) for case in cases], "url string, host int, rule int"
    )
    result_df = apply_url_rules(pages_df, RULES).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert [tuple(row) for row in result_df.collect()] == cases
    assert apply_url_rules(pages_df.limit(0), RULES).count() == 0
    assert {
        row.verdict for row in apply_url_rules(pages_df, [], "block").collect()
    } == {"block"}


def test_rule_rejects_invalid_host():
    with pytest.raises(ValueError):
        UrlRule("block", "a.org/x")


def test_query_matches_sql_without_shuffle(spark, generated_dir):
    verdicts_df = queries.url_verdicts(spark, generated_dir)
    assert_leading_columns_match_sql(
        verdicts_df, statement("llm/url_verdicts"), generated_dir, "pages"
    )
    plan = get_final_plan(verdicts_df)
    assert (
        "Exchange" not in plan
        and "html" not in plan
        and plan.count("ArrowEvalPython") == 1
    )
