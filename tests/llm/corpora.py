"""Small synthetic corpora for the tests."""

from __future__ import annotations

import re
import string
from collections import Counter
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.rows import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators also use, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "rank",
        "tie",
        "key",
        "size",
        "copies",
        "digest",
        "serial",
        "position",
        "block",
        "carried",
        "target",
    ),
    *(
        "score",
        "spans",
        "kept",
        "stratum",
        "level",
        "n_words",
        "pii",
        "licenses",
        "held_out",
        "_metadata",
        "a.`b",
    ),
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ra", "tu", "ne"),
    "bb": ("sch", "ung", "ei", "ber", "keit", "ach"),
    "cc": ("да", "ро", "ми", "ст", "ол", "жи"),
}


def generate_text(rng: Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


LONG_TEXT = generate_text(Random(0), 30_000)
DUPLICATE_ROW = (7, generate_text(Random(1), 60), "aa", "web")

EDGE_CASE_ROWS = [
    (1, None, "aa", "web"),
    (2, "", None, "web"),
    (3, " \t\n\x0b\x0c\r", "bb", None),
    (None, generate_text(Random(2), 70, "bb"), "bb", "books"),
    (None, None, None, None),
    (4, LONG_TEXT, "aa", "books"),
    (5, "x" * 20_000, None, "web"),
    (6, "Ünï 😀 \x00 ▁ \u00a0\u2028 1.2 İ", "aa", "Web"),
    *[DUPLICATE_ROW] * 3,
    (7, generate_text(Random(3), 55), "aa", None),
]


def make_documents_df(spark, rows) -> DataFrame:
    """Build a documents DataFrame from tuples like `EDGE_CASE_ROWS` or from plain texts, which use their index as ID."""
    records = [
        row if isinstance(row, tuple) else (index, row, "aa", "web")
        for index, row in enumerate(rows)
    ]
    return make_df(spark, records, DOCUMENT_SCHEMA).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.create_map(F.lit(name), F.lit(1)).alias(name)
            for name in CONFLICTING_COLUMNS
        ),
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
