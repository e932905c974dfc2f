import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm.jobs import SITE_RULES
from tallystar.llm.url_filter import glob_rule, apply_url_rules, build_site_rules
from tallystar.llm.wildcards import GlobAutomaton, escape
from tests.llm.texts import with_clashing_columns
from tests.support.results import collect_sorted, values

_WILDCARD_PATTERNS = {"*": "[^/]*", "?": "[^/]"}


def glob_to_regex(glob: str) -> str:
    tokens = re.findall(r"\\.|\*+|.", glob)
    return "".join(
        (
            ".*"
            if token[:2] == "**"
            else _WILDCARD_PATTERNS.get(token, re.escape(token[-1]))
        )
        for token in tokens
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("ab/é*?\\", max_size=7), max_size=40),
    st.lists(st.text("ab/é😀*", max_size=9), max_size=20),
)
def test_glob_automaton_matches_reference_regexes(globs, strings):
    expected = [
        next((n for n, g in enumerate(globs) if re.fullmatch(glob_to_regex(g), s)), -1)
        for s in strings
    ]
    assert GlobAutomaton(globs).first_match(strings).tolist() == expected


def test_globs_match_across_machine_word_boundaries_and_on_long_strings():
    automaton = GlobAutomaton(
        ["a" * 70 + "*" + "b" * 70, escape("?*\\") + "**", "**.exe", "x**"]
    )
    strings = [
        "a" * 70 + "b" * 70,
        "a" * 69 + "b" * 71,
        "?*\\/",
        "x/" * 3000 + ".exe",
        "x/" * 3000 + ".exe2",
        "",
    ]
    assert automaton.first_match(strings).tolist() == [0, -1, 1, 2, 3, -1]


def test_longest_matching_site_rule_takes_precedence(table):
    expected = [
        (
            "https://WWW.Example.COM/en/a?x=/fr/#y",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://example.com/en/" + "p" * 10**6,
            "example.com",
            "/en/" + "p" * 10**6,
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("ftp://net/fr/\nx", "net", "/fr/\nx", "net/fr/", "block"),
        ("http://Ä.org/b.net/fr/", "Ä.org", "/b.net/fr/", None, "allow"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("http://a.com?u=http://b.net/fr/", "a.com", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result_df = apply_url_rules(
        with_clashing_columns(table([row[:1] for row in expected], "url string")),
        SITE_RULES,
    )
    assert (
        list(
            map(
                tuple,
                result_df.select("url", "host", "path", "rule", "verdict").collect(),
            )
        )
        == expected
    )


def test_rule_without_path_matches_only_host_and_subdomains(table):
    pages = table(
        [("http://a.org",), ("http://b.a.org/x",), ("http://a.organic/x",)],
        "url string",
    )
    result_df = apply_url_rules(
        pages, build_site_rules([("allow", "A.org", "")]), default="block"
    )
    assert values(result_df, "verdict") == ["allow", "allow", "block"]


def test_empty_input_empty_rules_and_invalid_verdict(table):
    assert apply_url_rules(table([], "url string"), SITE_RULES).collect() == []
    assert collect_sorted(
        apply_url_rules(table([("http://a/",)], "url string"), []), "rule", "verdict"
    ) == [(None, "allow")]
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(table([], "url string"), [glob_rule("maybe", "**")])
