"""Normalize manually entered and provider-supplied text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's built-in trim removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(column: Column | str) -> Column:
    """Trim leading and trailing whitespace, preserving nulls."""
    return F.btrim(column, F.lit(WHITE_SPACE))


def required_text(column: Column | str) -> Column:
    """Trim whitespace and replace null with an empty string."""
    return F.coalesce(trimmed(column), F.lit(""))


def trim_to_null(column: Column | str) -> Column:
    """Trim whitespace and return null if the result is empty."""
    return F.nullif(trimmed(column), F.lit(""))


def is_blank(column: Column | str) -> Column:
    """Return whether the string is null, empty or only whitespace."""
    return F.isnull(column) | ~F.rlike(column, F.lit(r"(?U)\S"))


def null_if_blank(column_name: str) -> Column:
    """Replace blank values with null, leaving other values untrimmed."""
    return F.when(~is_blank(column_name), F.col(column_name))


def code(column: Column | str) -> Column:
    """Normalize a country or indicator code by trimming and uppercasing it. Null becomes an empty string."""
    return F.upper(required_text(column))


def non_blank_items(array_column: Column | str) -> Column:
    """Trim each element of a string array and drop the blank ones."""
    return F.array_remove(F.transform(array_column, required_text), "")


def is_full_match(column: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, the end anchor rejects a trailing newline."""
    return column.rlike(rf"\A(?:{pattern})\z")


def is_country_code(column: Column) -> Column:
    """Return whether the string consists of three or more uppercase letters."""
    return is_full_match(column, "[A-Z]{3,}")


def concept_key(column: Column | str) -> Column:
    """The spelling-proof key of a dimension name: 'Counterpart Area' gives 'counterpart-area'."""
    return _join_words(column, "-")


def slugify(column: Column | str, fallback: str) -> Column:
    """Convert text to a column name slug, or return ``fallback`` if it has no ASCII letters or digits."""
    return F.regexp_replace(_join_words(column, "_"), r"\A\z", fallback)


def metric_key() -> Column:
    """Build the row's metric key, formatted as 'source_id:indicator_code'."""
    return F.expr("concat(source_id, ':', indicator_code)")


def _join_words(column: Column | str, separator: str) -> Column:
    return F.btrim(
        F.regexp_replace(F.lower(column), "[^a-z0-9]+", separator), F.lit(separator)
    )
