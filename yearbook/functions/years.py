"""Column expressions for year ranges and year sets encoded as bitmasks.

A year set is an array of three BIGINT words with one bit per year, starting at `FIRST_YEAR`. Unlike a
collected list, it has a fixed size, so unions and intersections run as hash aggregates with
partial aggregation before the shuffle, regardless of group size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from yearbook.panel import FIRST_YEAR, LAST_YEAR

WORD_BITS = 64
WORD_INDICES = range((LAST_YEAR - FIRST_YEAR) // WORD_BITS + 1)


def year_range(start_expr: str, end_expr: str) -> Column:
    """Return the years between two Spark SQL expressions, inclusive; empty if reversed or either is null."""
    return F.expr(
        f"if({start_expr} <= {end_expr}, sequence({start_expr}, {end_expr}), array())"
    )


def values_by_year() -> Column:
    """Aggregate the facts of one series into a map from ``year`` to ``value``."""
    return F.expr("map_from_entries(collect_list(struct(year, value)))")


def collect_years(condition: str = "true") -> Column:
    """Aggregate the ``year`` values of rows matching ``condition`` (Spark SQL) into a year set."""
    offset = f"(year - {FIRST_YEAR})"
    return _words(
        f"bit_or(if({condition} AND {offset} div {WORD_BITS} = {{word}}, shiftleft(1L, {offset}), 0L))"
    )


def intersect_years(name: str) -> Column:
    """Aggregate the year sets in column ``name`` into their intersection, treating null as the empty set."""
    return _words(f"bit_and(coalesce({name}[{{word}}], 0L))")


def union_years(name: str) -> Column:
    """Aggregate the year sets in column ``name`` into their union."""
    return _words(f"bit_or({name}[{{word}}])")


def year_count(name: str) -> Column:
    """Return the size of the year set in column ``name``."""
    return F.expr(" + ".join(f"bit_count({name}[{word}])" for word in WORD_INDICES))


def latest_year(name: str) -> Column:
    """Return the latest year of the set in column ``name``, or null if the set is empty."""
    branches = " ".join(
        f"WHEN {name}[{word}] != 0 THEN {FIRST_YEAR + word * WORD_BITS - 1} + length(bin({name}[{word}]))"
        for word in reversed(WORD_INDICES)
    )
    return F.expr(f"CASE {branches} END")


def _words(template: str) -> Column:
    return F.expr(
        f"array({', '.join(template.format(word=word) for word in WORD_INDICES)})"
    )
