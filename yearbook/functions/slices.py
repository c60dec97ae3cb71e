"""Parse the JSON that identifies a dimension slice."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.documents import REF_TYPE, field, is_object, with_parsed_json
from yearbook.functions.rules import first_matching_rule
from yearbook.functions.text import required_text, slugify
from yearbook.panel import EMPTY_DIMENSIONS_JSON

# Spark sorts object keys by UTF-16 code unit, which puts U+E000..U+FFFF after the characters above
# U+FFFF. Prefixing them with the last character before the surrogate range restores code point order.
_SHIFT_PREFIX = "\ud7ff"
_NEEDS_SHIFT_PATTERN = "([\ud7ff\ue000-\uffff])"


def describe_slices(df: DataFrame) -> DataFrame:
    """Add columns parsed from ``dimensions_json``. Intended for distinct slices, not every fact row.

    - ``slice_status``: ``ok``, ``invalid_json`` or ``not_object``. Blank or null input is the empty slice.
    - ``dimension_signature``: the slice's canonical JSON, compact and with keys sorted
      recursively; null unless ok.
    - ``members``: one (concept, id, value, flat) struct per dimension, sorted by concept; null unless ok.
      A member is either an object with id and value, or a plain string stored in ``flat``.
    """
    json_text = F.when(is_slice_unspecified(), EMPTY_DIMENSIONS_JSON).otherwise(
        required_text("dimensions_json")
    )
    parsed_df = with_parsed_json(df, "_slice", json_text)
    unescaped = F.when(is_object("_slice"), field("_slice"))
    shifted_df = with_parsed_json(
        parsed_df,
        "_shifted",
        F.regexp_replace(unescaped, _NEEDS_SHIFT_PATTERN, _SHIFT_PREFIX + "$1"),
    )
    entries = F.map_entries(field("_slice", data_type="map<string, variant>"))
    return shifted_df.withColumns(
        {
            "slice_status": first_matching_rule(
                invalid_json="_slice IS NULL",
                not_object="_shifted IS NULL",
                otherwise="ok",
            ),
            "dimension_signature": F.regexp_replace(
                field("_shifted"), _SHIFT_PREFIX + _NEEDS_SHIFT_PATTERN, "$1"
            ),
            "members": F.sort_array(F.transform(entries, _parse_member)),
        }
    ).drop("_slice", "_shifted")


def is_slice_unspecified() -> Column:
    """Return whether ``dimensions_json`` is blank or JSON null."""
    return required_text("dimensions_json").isin("", "null")


def build_column_suffix(members: Column | str) -> Column:
    """Build a slice's wide column name suffix: '__<concept>_<member>' for each dimension."""

    def format_member(member: Column) -> Column:
        label = F.coalesce(
            member["flat"],
            F.when(member["id"] != "", member["id"]),
            F.when(member["value"] != "", member["value"]),
            F.lit("unknown"),
        )
        return F.concat(
            F.lit("__"),
            slugify(member["concept"], "metric"),
            F.lit("_"),
            slugify(label, "metric"),
        )

    return F.array_join(F.transform(members, format_member), "")


def _parse_member(entry: Column) -> Column:
    member_ref = F.try_variant_get(entry["value"], "$", REF_TYPE)
    return F.struct(
        entry["key"].alias("concept"),
        member_ref["id"].alias("id"),
        member_ref["value"].alias("value"),
        F.when(
            member_ref.isNull(), F.try_variant_get(entry["value"], "$", "string")
        ).alias("flat"),
    )
