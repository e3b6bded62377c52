"""String helpers for city and station names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_city(name: Column) -> Column:
    """Trim and lowercase a city name to match the catalogue, preserving inner whitespace and accents."""
    # Trimming with a custom character set is slow, so skip it when both ends are visible ASCII characters.
    starts_visible, ends_visible = (
        F.substring(name.cast("binary"), pos, 1).between(b"!", b"~") for pos in (1, -1)
    )
    return F.lower(
        F.when(starts_visible & ends_visible, name).otherwise(
            F.btrim(name, F.lit(WHITE_SPACE))
        )
    )


def first_localized_name(names: Column) -> Column:
    """Return the first entry of a language-to-name map as a struct of `key` and `value`, or null if it is empty."""
    return F.get(F.map_entries(names), 0)
