"""Parse the provider's catalog records into typed rows: countries, indicators, dimensions and their members."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.documents import REF_TYPE
from yearbook.functions.numbers import integer, number
from yearbook.functions.records import explode_records, with_fields
from yearbook.functions.rules import first_matching_rule
from yearbook.functions.text import (
    code,
    concept_key,
    non_blank_items,
    trim_to_null,
    required_text,
    slugify,
)
from yearbook.operators.registry import normalize_registry
from yearbook.panel import INDICATOR_KEY
from yearbook.plans.joins import lookup

# The dimensions that every source has. Any additional dimension makes a source multidimensional.
CORE_CONCEPTS = ["country", "series", "time"]

RUN_SOURCE = ["run_id", "source_id"]
RUN_CONCEPT = [*RUN_SOURCE, "concept_key"]

_REF_FIELDS = "id: string, value: string"
_COUNTRY_FIELDS = f"""
    id: string, iso2Code: string, name: string, capitalCity: string, longitude: string, latitude: string,
    region: {REF_TYPE}, adminregion: {REF_TYPE}, incomeLevel: {REF_TYPE}, lendingType: {REF_TYPE}
"""
# Maps each classification's column prefix to its source field in the record.
_CLASSIFICATIONS = {
    "region": "region",
    "admin_region": "adminregion",
    "income_level": "incomeLevel",
    "lending_type": "lendingType",
}
_INDICATOR_FIELDS = f"""
    id: string, name: string, value: string, unit: string, source: {REF_TYPE}, sourceNote: string,
    sourceOrganization: string, topics: array<{REF_TYPE}>
"""


def normalize_countries(records: DataFrame) -> DataFrame:
    """Flatten country records and mark the roll-up entities, such as the world, as aggregates."""
    return with_fields(records, "raw", "record", _COUNTRY_FIELDS).select(
        "page_id",
        "record_no",
        "run_id",
        code("raw.id").alias("country_code"),
        code("raw.iso2Code").alias("iso2_code"),
        required_text("raw.name").alias("country_name"),
        *[
            required_text(f"raw.{source_field}.{subfield}").alias(f"{prefix}_{suffix}")
            for prefix, source_field in _CLASSIFICATIONS.items()
            for subfield, suffix in (("id", "code"), ("value", "name"))
        ],
        required_text("raw.capitalCity").alias("capital_city"),
        number(F.col("raw.longitude")).alias("longitude"),
        number(F.col("raw.latitude")).alias("latitude"),
        is_aggregate("raw.region").alias("is_aggregate"),
    )


def is_aggregate(region_column: str) -> Column:
    """Check whether an (id, value) struct column holds the region that the provider assigns to roll-up entities."""
    return (code(f"{region_column}.id") == "NA") | F.lower(
        required_text(f"{region_column}.value")
    ).isin("aggregate", "aggregates")


def normalize_indicators(records: DataFrame) -> DataFrame:
    """Flatten indicator records with their source and topics."""
    return with_fields(records, "raw", "record", _INDICATOR_FIELDS).select(
        "page_id",
        "record_no",
        "run_id",
        integer(F.col("raw.source.id"), "bigint").alias("source_id"),
        required_text("raw.source.value").alias("source_name"),
        code("raw.id").alias("indicator_code"),
        required_text(F.expr("if(raw.name != '', raw.name, raw.value)")).alias(
            "indicator_name"
        ),
        trim_to_null("raw.unit").alias("source_unit"),
        required_text("raw.sourceNote").alias("source_note"),
        required_text("raw.sourceOrganization").alias("source_organization"),
        F.concat_ws("|", non_blank_items("raw.topics.id")).alias("topic_ids"),
        F.concat_ws("|", non_blank_items("raw.topics.value")).alias("topic_names"),
    )


def apply_registry(indicators: DataFrame, registry: DataFrame) -> DataFrame:
    """Enrich indicators with curated registry metadata and record the source of each category and unit.

    The registry is not an allowlist: unregistered indicators are kept and fall back to the provider's
    first topic and unit.
    """
    entries = normalize_registry(registry).select(
        *INDICATOR_KEY, F.struct("*").alias("entry")
    )
    topic_category = slugify(_first_topic(), "uncategorized")
    category_source = first_matching_rule(
        registry="entry IS NOT NULL",
        missing=topic_category == "uncategorized",
        otherwise="provider_topic",
    )
    unit_source = first_matching_rule(
        registry="entry.unit IS NOT NULL",
        provider="source_unit IS NOT NULL",
        otherwise="missing",
    )
    metadata_columns = {
        "alias": F.col("entry.alias"),
        "name_ru": F.col("entry.name_ru"),
        "category": F.coalesce("entry.category", topic_category),
        "category_source": category_source,
        "role": F.expr("coalesce(entry.role, 'unassigned')"),
        "unit": F.coalesce("entry.unit", "source_unit"),
        "display_unit": F.coalesce("entry.display_unit", "source_unit", "entry.unit"),
        "unit_source": unit_source,
        "is_registered": F.col("entry").isNotNull(),
    }
    return (
        lookup(indicators, entries, INDICATOR_KEY)
        .withColumns(metadata_columns)
        .drop("entry")
    )


def source_concepts(concept_pages: DataFrame) -> DataFrame:
    """List the dimensions per run and source, and classify the source as classic, multidimensional or unusable."""
    records = explode_records(
        concept_pages.filter("status = 'ok'").select(*RUN_SOURCE, "records"), outer=True
    )
    concept_names = (
        with_fields(records, "raw", "record", _REF_FIELDS)
        .select(*RUN_SOURCE, trim_to_null("raw.id").alias("name"))
        .withColumn("key", concept_key("name"))
    )
    sources = concept_names.groupBy(*RUN_SOURCE).agg(
        F.sort_array(F.collect_set("key")).alias("concept_keys"),
        F.sort_array(
            F.collect_set(F.when(~F.col("key").isin(CORE_CONCEPTS), F.col("name")))
        ).alias("extra_concepts"),
        F.size(F.collect_set("name")).alias("name_count"),
    )
    status = first_matching_rule(
        no_concepts="name_count = 0",
        ambiguous_concept="name_count > size(concept_keys)",
        missing_concept=F.size(F.array_except(F.lit(CORE_CONCEPTS), "concept_keys"))
        > 0,
        otherwise="ok",
    )
    strategy = first_matching_rule(
        advanced="size(extra_concepts) > 0", otherwise="classic"
    )
    return sources.withColumns(
        {"status": status, "strategy": F.when(status == "ok", strategy)}
    ).drop("name_count")


def list_member_entries(variable_records: DataFrame) -> DataFrame:
    """Return one row per dimension member entry, without deduplicating repeated members."""
    members = with_fields(variable_records, "raw", "record", _REF_FIELDS).select(
        *RUN_SOURCE,
        concept_key("subject").alias("concept_key"),
        required_text("raw.id").alias("member_id"),
        required_text("raw.value").alias("member_name"),
        F.struct("request_id", "requested_page", "record_no").alias("listed_at"),
    )
    return members.filter("member_id != ''")


def source_members(variable_records: DataFrame) -> DataFrame:
    """Deduplicate each source's dimension members, keeping the name from each member's last entry."""
    entries_by_member = list_member_entries(variable_records).groupBy(
        *RUN_CONCEPT, "member_id"
    )
    return entries_by_member.agg(
        F.max_by("member_name", "listed_at").alias("member_name")
    )


def _first_topic() -> Column:
    return F.coalesce(
        F.get(non_blank_items(F.split("topic_names", r"\|")), 0), F.lit("")
    )
