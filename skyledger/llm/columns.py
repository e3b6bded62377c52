"""Column expressions and query plan helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word delimiters. These are exactly the characters matched by `\s` in Spark's regular expressions.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"\S+"

# Broadcast threshold: about 100 MB as a hash table, assuming a few numeric columns per row.
BROADCAST_ROWS = 1_000_000


def text_or_empty(col_name: str = "text") -> Column:
    """Return a string column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def words(text: Column) -> Column:
    """Split `text` into an array of whitespace-delimited words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Return the number of regex matches in `text` as a long."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def remove_white_space(text: Column) -> Column:
    """Remove all whitespace from `text`. Six byte-wise replacements take half the time of one regex."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row even if `body` references it inside a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Hash all columns of each row, supporting arbitrary column names and types."""
    columns = (F.col("`{}`".format(name.replace("`", "``"))) for name in df.columns)
    return F.xxhash64(
        F.lit(seed), *(F.xxhash64(column.cast("string")) for column in columns)
    )


def uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(hash_col, 12) + 0.5) / float(2**52)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if `df` has at most `max_rows` rows; otherwise leave it for a shuffle join.

    This triggers a count, and expects `df` to be materialized and to have fixed-width rows.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
