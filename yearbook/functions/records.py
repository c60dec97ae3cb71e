"""Lists of JSON records as VARIANT: taking them out of a parsed document, flattening them and reading their fields.

VARIANT holds nearly every document exactly, and such a document is parsed only once. But it rounds a number with
an exponent or over 38 digits, drops trailing zeros and the sign of zero, and loses half a surrogate pair. Only a
document that may hold one of these is parsed again, with those parts turned into strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.documents import (
    ANY_OBJECT_TYPE,
    evaluate_once,
    field,
    parse_and_extract,
)

# The end of a number that VARIANT would spell differently. A match inside a string costs only time.
_LOSSY_NUMBER_PATTERN = (
    r"[0-9](?:(?:[eE][-+]?[0-9]++|\.[0-9]++(?<=0)|(?<=-0))\s*+[,\]}]|[.0-9]{38})"
)
# In valid JSON: all up to the next number that isn't a short integer, and then that number.
_UP_TO_FRACTION_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?:0|-?[1-9][0-9]{0,17}+)(?![0-9.eE]))*+)(-?[0-9][-+.0-9eE]*+)'
# Once all fractions are boxed like this, every fraction that is left opens a box, so no data can pass for one.
_BOX = '[0.5,"$2"]'
_BOXED_NUMBER = r'\[0\.5,"([-+.0-9eE]++)"\]'
# The backslash of a surrogate is doubled to keep it as text, and so is an escaped backslash, to tell the two apart.
_ESCAPE = r"\\\\|\\(?=u[dD][89a-fA-F])"
_DOUBLED_ESCAPE = r"(\\\\)\\\\|(\\)\\(?=u)"


def build_record_columns(
    document: str, text: str, paths: Column, is_respelled: Column
) -> dict[str, Column]:
    """The objects in the document's lists at ``paths``, for `explode_records`. All are null if the paths are.

    - ``records``: one VARIANT list, in which a number that is read as text gives its digits as written. It is
      wrapped in an array, where Parquet stores it as it is instead of taking it apart.
    - ``record_count``: its length.
    - ``exact_texts``: the records as JSON text if the document `may_be_respelled`, else null.
    """

    def gathered(copy: Column | str) -> Column:
        return _extract_objects(copy, paths).cast("variant")

    def unboxed(copy: Column) -> Column:
        return F.transform(_extract_objects(copy, paths), _to_unboxed_json)

    counts = F.transform(
        paths,
        lambda path: F.size(F.array_compact(_items(document, path, ANY_OBJECT_TYPE))),
    )
    is_one_clean_list = (F.size(paths) == 1) & F.forall(
        field(document, paths[0], f"array<{ANY_OBJECT_TYPE}>"), F.isnotnull
    )
    with_digits = parse_and_extract(
        F.regexp_replace(text, _UP_TO_FRACTION_PATTERN, '$1"$2"'), gathered
    )
    boxed = F.regexp_replace(
        F.regexp_replace(text, _UP_TO_FRACTION_PATTERN, f"$1{_BOX}"), _ESCAPE, "$0$0"
    )
    records = F.when(is_respelled, with_digits).when(
        is_one_clean_list, field(document, paths[0], "variant")
    )
    return {
        "records": F.array(records.otherwise(gathered(document))),
        "record_count": F.aggregate(
            counts, F.lit(0).cast("long"), lambda total, count: total + count
        ),
        "exact_texts": F.when(is_respelled, parse_and_extract(boxed, unboxed)),
    }


def may_be_lossy_as_variant(text: str) -> Column:
    """Whether VARIANT may fail to hold some number or string of the JSON text as it is written."""
    holds = F.col(text).contains
    # Most texts have no such escape at all, which one search tells instead of two.
    return F.col(text).rlike(_LOSSY_NUMBER_PATTERN) | (
        holds(r"\u") & (holds(r"\ud") | holds(r"\uD"))
    )


def explode_records(frame: DataFrame, outer: bool = False) -> DataFrame:
    """One row per record of the `record_columns`, with its ``record_no`` from 1, in place of those columns.

    ``record`` is its VARIANT, for `with_fields`. If the frame has ``exact_texts``, ``record_text`` is compact
    JSON of equal value. With ``outer``, a row without records stays, with nulls.
    """
    functions = frame.sparkSession.tvf
    items = (functions.variant_explode_outer if outer else functions.variant_explode)(
        F.col("records").outer()[0]
    )
    flat = (
        frame.lateralJoin(items)
        .withColumnsRenamed({"value": "record"})
        .withColumn("record_no", F.col("pos") + 1)
    )
    if "exact_texts" in frame.columns:
        flat = flat.withColumn(
            "record_text", F.coalesce(F.get("exact_texts", "pos"), F.to_json("record"))
        )
    return flat.drop("records", "record_count", "exact_texts", "pos", "key")


def with_fields(frame: DataFrame, name: str, record: str, fields: str) -> DataFrame:
    """Add the declared ``fields`` of the VARIANT column ``record`` as the struct ``name``.

    A part of another shape than declared is null and harms no other part.
    """
    return evaluate_once(
        frame, **{name: F.try_variant_get(record, "$", f"struct<{fields}>")}
    )


def _items(document: Column | str, path: Column, item_type: str) -> Column:
    return F.coalesce(field(document, path, f"array<{item_type}>"), F.array())


def _extract_objects(document: Column | str, paths: Column) -> Column:
    items = F.flatten(
        F.transform(paths, lambda path: _items(document, path, "variant"))
    )
    return F.filter(
        items, lambda item: F.try_variant_get(item, "$", ANY_OBJECT_TYPE).isNotNull()
    )


def _to_unboxed_json(record: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(F.to_json(record), _BOXED_NUMBER, "$1"),
        _DOUBLED_ESCAPE,
        "$1$2",
    )
