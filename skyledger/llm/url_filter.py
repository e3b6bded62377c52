"""Allow or block pages using URL glob rules, matching all rules in a single pass over each URL."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import map_texts
from skyledger.llm.columns import text_or_empty
from skyledger.llm.globs import GlobAutomaton, escape

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A rule that assigns `verdict` to normalized URLs (host + path) matching any of `globs` (see `globs.py`)."""

    name: str
    verdict: str
    globs: tuple[str, ...]
    priority: int = 0


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """Build a rule for a path prefix on a lowercase host and its subdomains. Longer rules take priority."""
    name = host + path
    return UrlRule(
        name, verdict, (f"{escape(name)}**", f"*.{escape(name)}**"), len(name)
    )


def glob_rule(verdict: str, glob: str, priority: int = 0) -> UrlRule:
    """Build a rule from a single glob. By default it has lower priority than any site rule."""
    return UrlRule(glob, verdict, (glob,), priority)


# URLs with no prose content: executables, scripts, archives, stylesheets, login and shopping pages, and ad hosts.
NON_PROSE_RULES = tuple(
    glob_rule(BLOCK, glob)
    for glob in (
        *(
            f"*/**.{extension}"
            for extension in ("apk", "css", "dmg", "exe", "gz", "iso", "js", "zip")
        ),
        *(
            f"**/{page}{suffix}"
            for page in ("cart", "checkout", "login", "wp-admin")
            for suffix in ("", "/**")
        ),
        *(f"{host}.*.*/**" for host in ("ads", "ads?", "adserver*", "tracking")),
    )
)


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` parsed from `url`, the name of the applied `rule` (or null), and the `verdict`.

    The highest-priority matching rule applies; ties go to block rules, then to the first listed. If no rule matches,
    the verdict is `default`. A URL that is null or has no `://` gets an empty host and path. URLs are never
    truncated, rows are evaluated independently, and existing columns with these four names are overwritten.
    Empty input produces empty output.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-rule.priority, rule.verdict != BLOCK)
    )
    automaton = GlobAutomaton.compile(
        [glob for rule in sorted_rules for glob in rule.globs]
    )
    outcomes = [
        *((rule.name, rule.verdict) for rule in sorted_rules for _ in rule.globs),
        (None, default),
    ]
    decisions = pa.array(
        outcomes, pa.struct({"rule": pa.string(), "verdict": pa.string()})
    )

    def match_rules(urls: pa.Array) -> pa.Array:
        return decisions.take(automaton.first_match(urls) % len(decisions))

    host, path = parse_host_and_path(text_or_empty("url"))
    decision = map_texts(
        F.concat(host, path), match_rules, "rule string, verdict string"
    )
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": decision["rule"],
            "verdict": decision["verdict"],
        }
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first `://`, excluding the query and fragment."""
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path
