"""Normalize classic and multidimensional records into long-format observation rows."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.documents import REF_TYPE
from yearbook.functions.numbers import integer, number
from yearbook.functions.records import with_fields
from yearbook.functions.text import (
    code,
    concept_key,
    trim_to_null,
    required_text,
    trimmed,
)
from yearbook.operators.ingest.catalogs import CORE_CONCEPTS
from yearbook.panel import INDICATOR_KEY, EMPTY_DIMENSIONS_JSON
from yearbook.plans.joins import lookup

RUN_INDICATOR = ["run_id", *INDICATOR_KEY]

_VARIABLE = "variable: array<struct<concept: string, id: string, value: string>>"
# The fields of a classic record, followed by the one field specific to multidimensional records.
_RECORD_FIELDS = f"""
    value: string, indicator: {REF_TYPE}, country: {REF_TYPE}, countryiso3code: string, date: string, unit: string,
    obs_status: string, decimal: string, {_VARIABLE}
"""
# The purely descriptive observation columns, and the reduced schema needed to derive all other columns.
LABELS = [
    "indicator_name",
    "country_name",
    "source_unit",
    "observation_status",
    "decimal_scale",
]
_UNLABELED_RECORD_FIELDS = f"value: string, indicator: struct<id: string>, countryiso3code: string, date: string, {_VARIABLE}"
_IS_CLASSIC = "endpoint = 'observations'"
_DEDUPLICATED_EXTRAS = """
    filter(extras, (extra, i) -> NOT array_contains(slice(extras.concept, i + 2, size(extras)), extra.concept))
"""

# Maps each enriched fact column to the indicator column it is copied from.
ENRICHMENT_COLUMNS = {
    "indicator_alias": "alias",
    "indicator_name_ru": "name_ru",
    "indicator_category": "category",
    "category_source": "category_source",
    "indicator_role": "role",
    "unit": "unit",
    "display_unit": "display_unit",
    "unit_source": "unit_source",
    "is_registered": "is_registered",
}


def normalize_observations(records: DataFrame, with_labels: bool = True) -> DataFrame:
    """Parse each record of the ``observations`` and ``series_data`` endpoints into a typed row, in one pass.

    No rows are dropped or merged: unparseable values become null or empty and are left to the data quality
    checks. Page-level columns are preserved.

    Spark converts every declared field of a record, even if no later step reads it. Callers that don't need
    the `LABELS` can pass ``with_labels=False`` to get the same rows without those columns.
    """
    page_columns = [
        name for name in records.columns if name not in ("record", "record_text")
    ]
    parsed = with_fields(
        records,
        "raw",
        "record",
        _RECORD_FIELDS if with_labels else _UNLABELED_RECORD_FIELDS,
    )
    with_variables = parsed.withColumn("variables", _keyed_variables())
    with_members = with_variables.withColumn("extras", _extra_dimensions()).selectExpr(
        *page_columns,
        "raw",
        *[
            f"{_concept_member_sql(key)} AS {key}"
            for key in ("series", "country", "time")
        ],
        f"sort_array({_DEDUPLICATED_EXTRAS}) AS extras",
    )
    columns = [
        column.alias(name)
        for name, column in _typed_columns().items()
        if with_labels or name not in LABELS
    ]
    return with_members.select(*page_columns, *columns).withColumn(
        "is_missing", F.isnull("value")
    )


def enrich_observations(observations: DataFrame, indicators: DataFrame) -> DataFrame:
    """Join indicator metadata onto observations. ``indicators`` must be unique by run and key."""
    metadata = indicators.selectExpr(
        *RUN_INDICATOR,
        *[f"{source} AS {name}" for name, source in ENRICHMENT_COLUMNS.items()],
    )
    return lookup(observations, metadata, RUN_INDICATOR)


def find_duplicate_indicators(indicators: DataFrame) -> DataFrame:
    """Find indicators listed more than once in a run's catalog, which would fan out the join to observations."""
    return (
        indicators.groupBy(*RUN_INDICATOR)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


@cache
def _typed_columns() -> dict[str, Column]:
    is_classic = F.expr(_IS_CLASSIC)
    time_dimension_year = F.coalesce(
        _year_digits("time.value"), _year_digits("time.id")
    ).try_cast("int")

    def select_by_format(classic_field: str, multidimensional_field: str) -> Column:
        return F.expr(
            f"if({_IS_CLASSIC}, raw.{classic_field}, {multidimensional_field})"
        )

    return {
        "indicator_code": code(select_by_format("indicator.id", "series.id")),
        "indicator_name": required_text(
            select_by_format("indicator.value", "series.value")
        ),
        "country_code": code(select_by_format("countryiso3code", "country.id")),
        "country_name": required_text(
            select_by_format("country.value", "country.value")
        ),
        "year": F.when(is_classic, integer(F.col("raw.date"))).otherwise(
            time_dimension_year
        ),
        "value": number(F.col("raw.value")),
        "dimensions_json": F.coalesce(
            F.to_json(F.map_from_entries("extras")), F.lit(EMPTY_DIMENSIONS_JSON)
        ),
        "dimension_count": F.expr("coalesce(array_size(extras), 0)"),
        "source_unit": F.when(is_classic, trim_to_null("raw.unit")),
        "observation_status": F.when(
            is_classic, required_text("raw.obs_status")
        ).otherwise(""),
        "decimal_scale": F.when(is_classic, integer(F.col("raw.decimal"))),
    }


@cache
def _keyed_variables() -> Column:
    """Convert a multidimensional record's entries to (key, concept, member) structs, skipping non-objects."""

    def add_concept_key(entry: Column) -> Column:
        concept = F.coalesce(entry["concept"], F.lit(""))
        lowercase_concept = F.lower(entry["concept"])
        # Fast path: most entries match a core concept once lowercased, so they skip the regex.
        key = F.when(
            lowercase_concept.isin(CORE_CONCEPTS), lowercase_concept
        ).otherwise(concept_key(concept))
        return F.struct(
            key.alias("key"), concept.alias("concept"), entry.alias("member")
        )

    return F.transform(
        F.expr(f"array_compact(if({_IS_CLASSIC}, NULL, raw.variable))"), add_concept_key
    )


def _concept_member_sql(key: str) -> str:
    """Build Spark SQL for the (concept, id, value) of the last variable with the given concept key."""
    return f"try_element_at(filter(variables, v -> v.key = '{key}'), -1).member"


@cache
def _extra_dimensions() -> Column:
    """Return trimmed (concept, member) structs for the non-core variables."""

    def trim_variable(variable: Column) -> Column:
        member = F.struct(
            *[
                required_text(variable["member"][subfield]).alias(subfield)
                for subfield in ("id", "value")
            ]
        )
        return F.struct(
            required_text(variable["concept"]).alias("concept"), member.alias("member")
        )

    return F.transform(
        F.expr(f"filter(variables, v -> v.key NOT IN {tuple(CORE_CONCEPTS)})"),
        trim_variable,
    )


def _year_digits(column_name: str) -> Column:
    """Extract the digits of a year formatted as 'YR2020' or '2020', or null if neither format matches."""
    return F.regexp_substr(
        trimmed(column_name), F.lit(r"(?<=\A[Yy][Rr])[0-9]+\z|\A[0-9]{4}\z")
    )
