"""Allow or block pages by matching their URLs against glob rules."""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.numeric import ColumnOrName
from tallystar.llm.wildcards import GlobAutomaton, escape
from tallystar.llm.words import sanitize_text

Verdict = Literal["allow", "block"]

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class UrlRule(NamedTuple):
    """An allow or block rule for canonical URLs that match any of its globs. See `wildcards` for the syntax."""

    name: str
    verdict: Verdict
    globs: tuple[str, ...]


def glob_rule(verdict: Verdict, glob: str) -> UrlRule:
    return UrlRule(glob, verdict, (glob,))


def build_site_rules(sites: Iterable[tuple[Verdict, str, str]]) -> list[UrlRule]:
    """Build rules from (verdict, host, path), longest first. Each matches a path prefix on a host and its subdomains."""
    rules = []
    for verdict, host, path in sites:
        name = host.translate(_ASCII_LOWER) + path
        suffixes = ["**"] if path else ["", "/**"]
        globs = tuple(
            f"{prefix}{escape(name)}{suffix}"
            for prefix in ("", "*.")
            for suffix in suffixes
        )
        rules.append(UrlRule(name, verdict, globs))
    return sorted(rules, key=lambda rule: -len(rule.name))


def extract_host_and_path(url: ColumnOrName) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path of a URL, dropping the scheme, query and fragment."""
    host, path = (
        F.regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    default: Verdict = "allow",
    url_column: str = "url",
) -> DataFrame:
    """Add each row's ``host`` and ``path``, the name of the first matching ``rule``, and its ``verdict``.

    All rules are compiled into one automaton that scans each URL once, regardless of length. No shuffle is required.
    If no rule matches, ``rule`` is null and the verdict is `default`. A URL that is null or lacks ``://`` has an
    empty host and path. Duplicate rows are each evaluated, existing columns with any of the four output names are
    overwritten, and empty input returns an empty result.
    """
    if {default, *(rule.verdict for rule in rules)} - {"allow", "block"}:
        raise ValueError("a verdict is either allow or block")
    automaton = GlobAutomaton([glob for rule in rules for glob in rule.globs])
    outcomes = pa.array(
        [
            (None, default),
            *((rule.name, rule.verdict) for rule in rules for _ in rule.globs),
        ],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )

    @F.arrow_udf("struct<rule string, verdict string>")
    def match_rules_udf(canonical_urls: pa.Array) -> pa.Array:
        return outcomes.take(automaton.first_match(canonical_urls.to_pylist()) + 1)

    host, path = extract_host_and_path(url_column)
    outcome = match_rules_udf(F.concat(host, path))
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": outcome["rule"],
            "verdict": outcome["verdict"],
        }
    )
