"""Column expressions used across the library.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. Strings are compared as stored: Spark orders UTF-8 bytes,
which is the same as ordering by code point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator used to render an itemset or a rule side as text.
LABEL_SEPARATOR = ", "
# Arrow between the two sides of a rule in insight details.
RULE_ARROW = " -> "
# Arrow between the two sides of a rule in display labels (U+2192).
DISPLAY_ARROW = " → "
# Category given to an item that the catalog does not know.
UNKNOWN_CATEGORY = "Unknown"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True when the string is null or empty after trimming spaces."""
    c = col_of(c)
    return c.isNull() | (F.trim(c) == "")


def not_blank(c: str | Column) -> Column:
    c = col_of(c)
    return c.isNotNull() & (F.trim(c) != "")


def label(c: str | Column) -> Column:
    """Render a sorted item array as text, the way reports show it."""
    return F.array_join(col_of(c), LABEL_SEPARATOR)


def round_half_up(c: str | Column, places: int = 4) -> Column:
    """Round to ``places`` decimals with exact halves going up."""
    scale = 10**places
    return F.floor(col_of(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def rule_order() -> list[Column]:
    """Total order of rules: lift, confidence, antecedent label, consequent."""
    return [
        F.col("lift").desc(),
        F.col("confidence").desc(),
        label("antecedent").asc(),
        F.col("consequent").asc(),
    ]


def itemset_order() -> list[Column]:
    """Total order of itemsets: count descending, then label ascending."""
    return [F.col("freq").desc(), label("items").asc()]


def sorted_distinct(c: str | Column) -> Column:
    """Distinct elements of an array, null elements removed, sorted."""
    return F.array_sort(F.array_distinct(F.filter(col_of(c), lambda x: x.isNotNull())))


def hash_unit(*parts: Column | str) -> Column:
    """Deterministic uniform draw in [0, 1) from the given key parts.

    The draw depends only on the values, never on row order or partitioning,
    so a generator built on it gives the same rows on any cluster.
    """
    key = F.concat_ws("|", *[col_of(p).cast("string") for p in parts])
    h = F.conv(F.substring(F.sha2(key, 256), 1, 13), 16, 10).cast("long")
    return h / F.lit(float(16**13))


def hash_int(lo: int, hi: int, *parts: Column | str) -> Column:
    """Deterministic uniform integer in [lo, hi] from the given key parts."""
    return (F.floor(hash_unit(*parts) * F.lit(hi - lo + 1)) + F.lit(lo)).cast("int")
