"""Resolve each ingest run's requested scope and validate it against the provider's catalogs and observations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions.documents import REF_TYPE
from yearbook.functions.records import with_fields
from yearbook.functions.rules import first_matching_rule
from yearbook.functions.text import (
    code,
    concept_key,
    is_country_code,
    is_full_match,
    metric_key,
    non_blank_items,
    trimmed,
)
from yearbook.operators.ingest.catalogs import (
    CORE_CONCEPTS,
    RUN_CONCEPT,
    RUN_SOURCE,
    is_aggregate,
)
from yearbook.operators.ingest.observations import RUN_INDICATOR
from yearbook.operators.registry import normalize_registry
from yearbook.panel import DEFAULT_SOURCE_ID, FIRST_YEAR, INDICATOR_KEY, LAST_YEAR
from yearbook.plans.joins import lookup, union_all

DEFAULT_START_YEAR = 2000
DEFAULT_END_YEAR = 2024

# The only dimension that has a default when multiple members are available: the total across all counterparts.
DEFAULTED_CONCEPT = "counterpart-area"
DEFAULT_MEMBER = "WLD"


def clean_scopes(scopes: DataFrame) -> DataFrame:
    """Apply defaults and normalize country codes without deduplicating them."""
    return scopes.withColumns(
        {
            "country_codes": F.array_remove(F.transform("country_codes", code), ""),
            "start_year": F.coalesce("start_year", F.lit(DEFAULT_START_YEAR)),
            "end_year": F.coalesce("end_year", F.lit(DEFAULT_END_YEAR)),
            "exclude_aggregates": F.coalesce("exclude_aggregates", F.lit(True)),
        }
    )


def has_safe_run_id() -> Column:
    """Check whether ``run_id`` is safe to use in a file name."""
    return is_full_match(F.col("run_id"), "[A-Za-z0-9._-]+")


def is_valid_scope() -> Column:
    """Check whether a cleaned scope has a valid run ID, year range and country list."""
    return (
        has_safe_run_id()
        & F.expr(
            f"{FIRST_YEAR} <= start_year AND start_year <= end_year AND end_year <= {LAST_YEAR}"
        )
        & F.expr(
            "size(country_codes) > 0 AND size(country_codes) = size(array_distinct(country_codes))"
        )
        & F.forall("country_codes", is_country_code)
    )


def requested_countries(scopes: DataFrame) -> DataFrame:
    """Explode cleaned scopes into one row per run and distinct requested country."""
    return scopes.selectExpr(
        "run_id", "explode(array_distinct(country_codes)) AS country_code"
    )


def resolve_indicator_selectors(scopes: DataFrame, registry: DataFrame) -> DataFrame:
    """Resolve each run's selectors to indicators, ignoring case. A null list selects all enabled aliases.

    A selector is matched as a registry alias, then as SOURCE:CODE, then as a uniquely registered code, and
    falls back to a code in the default source. ``status`` is ``ok``, ``invalid``, ``ambiguous`` or ``duplicate``.
    """
    entries = normalize_registry(registry)
    enabled_aliases = (
        entries.filter("enabled").agg(F.sort_array(F.collect_list("alias"))).scalar()
    )
    selectors = (
        scopes.select(
            "run_id",
            F.coalesce("indicator_selectors", enabled_aliases).alias("selectors"),
        )
        .select("run_id", F.posexplode_outer("selectors"))
        .select(
            "run_id", F.expr("pos + 1 AS selector_no"), trimmed("col").alias("selector")
        )
        .filter("selector != ''")
    )
    by_alias = entries.select("alias", F.struct(*INDICATOR_KEY).alias("aliased"))
    by_code = entries.groupBy(F.col("indicator_code").alias("known_code")).agg(
        F.count("*").alias("source_count"), F.min("source_id").alias("known_source")
    )
    candidates = selectors.join(
        by_alias, F.expr("lower(selector) = alias"), "left"
    ).join(
        by_code,
        F.expr(
            "upper(selector) = known_code AND aliased IS NULL AND NOT contains(selector, ':')"
        ),
        "left",
    )

    parts = F.split("selector", ":", 2)
    explicit_source_id = F.when(
        is_full_match(parts[0], "0*[1-9][0-9]*"), parts[0].try_cast("bigint")
    )
    source_id = F.when(F.size(parts) == 2, explicit_source_id).otherwise(
        F.coalesce("known_source", F.lit(DEFAULT_SOURCE_ID))
    )
    with_indicator_keys = candidates.withColumns(
        {
            "source_id": F.coalesce("aliased.source_id", source_id),
            "indicator_code": code(
                F.coalesce("aliased.indicator_code", F.element_at(parts, -1))
            ),
        }
    )
    failure_reason = first_matching_rule(
        invalid="source_id IS NULL OR indicator_code = '' OR indicator_code RLIKE '[;/: ]'",
        ambiguous="source_count > 1",
    )
    resolved = with_indicator_keys.withColumn("fault", failure_reason).withColumns(
        {name: F.expr(f"if(fault IS NULL, {name}, NULL)") for name in INDICATOR_KEY}
    )
    is_duplicate = (
        F.row_number().over(Window.partitionBy(*RUN_INDICATOR).orderBy("selector_no"))
        > 1
    )
    status = F.coalesce(
        "fault", first_matching_rule(duplicate=is_duplicate, otherwise="ok")
    )
    return resolved.select(
        "run_id", "selector_no", "selector", *INDICATOR_KEY, status.alias("status")
    )


def plan_dimension_slices(
    scopes: DataFrame,
    selected_indicators: DataFrame,
    concepts: DataFrame,
    members: DataFrame,
) -> DataFrame:
    """Select the members to ingest for each run and extra dimension.

    ``selected_indicators`` holds each run's indicators, ``concepts`` each source's dimensions and ``members``
    the available members. An unfiltered dimension requires a default, because ingesting every member
    would multiply the row count and picking one would be arbitrary.
    """
    requested_dimensions = _get_requested_dimensions(
        scopes, selected_indicators, concepts
    )
    matches_filter = "takes_all OR array_contains(asked, member_id)"
    is_default = (
        f"concept_key = '{DEFAULTED_CONCEPT}' AND member_id = '{DEFAULT_MEMBER}'"
    )
    extra_members = members.filter(~F.col("concept_key").isin(CORE_CONCEPTS)).select(
        *RUN_CONCEPT, "member_id"
    )
    members_by_dimension = (
        requested_dimensions.join(extra_members.distinct(), RUN_CONCEPT, "left")
        .groupBy(*requested_dimensions.columns)
        .agg(
            F.expr(
                f"sort_array(collect_set(if(is_extra AND ({matches_filter}), member_id, NULL))) AS chosen"
            ),
            F.expr(f"""
                CASE WHEN bool_or({is_default}) THEN '{DEFAULT_MEMBER}'
                     WHEN min(member_id) = max(member_id) THEN min(member_id) END AS default_member
            """),
        )
    )
    status = first_matching_rule(
        invalid_filter="has_filter AND (size(asked) = 0 OR size(asked) > size(array_distinct(asked)))",
        unused_source="NOT is_selected",
        unknown_concept="NOT is_extra",
        unknown_member="has_filter AND NOT takes_all AND size(chosen) < size(asked)",
        filter_required="NOT has_filter AND default_member IS NULL",
        otherwise="ok",
    )
    return members_by_dimension.withColumn("status", status).selectExpr(
        *RUN_CONCEPT,
        "has_filter",
        "status",
        "if(status = 'ok', if(has_filter, chosen, array(default_member)), NULL) AS members",
    )


def unavailable_scope(
    scopes: DataFrame, selected_indicators: DataFrame, catalog_records: DataFrame
) -> DataFrame:
    """Report requested countries and indicators missing from a run's catalogs, and excluded aggregates."""
    sources = selected_indicators.groupBy("run_id").agg(
        F.collect_set("source_id").alias("source_ids")
    )
    countries = scopes.selectExpr(
        "run_id", "exclude_aggregates", "explode(country_codes) AS code"
    )
    source_countries = lookup(countries, sources, ["run_id"], "inner").withColumn(
        "source_id", F.explode("source_ids")
    )
    requested_items = union_all(
        countries.withColumn("kind", F.lit("country")),
        source_countries.selectExpr(
            "run_id", "'source_country' AS kind", "concat(source_id, ':', code) AS code"
        ),
        selected_indicators.select(
            "run_id", F.lit("indicator").alias("kind"), metric_key().alias("code")
        ),
    )
    reason = first_matching_rule(
        unknown="count(is_offered) = 0 AND kind = 'country'",
        not_in_source="count(is_offered) = 0",
        aggregate="bool_or(exclude_aggregates) AND bool_or(is_aggregate)",
    )
    grouped_items = union_all(
        requested_items, _get_catalog_items(catalog_records)
    ).groupBy("run_id", "kind", "code")
    return grouped_items.agg(reason.alias("reason")).filter("reason IS NOT NULL")


def filter_run_scope(
    observations: DataFrame,
    scopes: DataFrame,
    selected_indicators: DataFrame,
    slices: DataFrame,
) -> DataFrame:
    """Add a ``verdict`` to each observation of a requested run: ``kept``, or the reason it is out of scope."""
    allowed_members = (
        slices.filter("status = 'ok'")
        .groupBy(*RUN_SOURCE)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(concept_key, members))) AS allowed"
            )
        )
    )
    indicators = selected_indicators.join(
        allowed_members, RUN_SOURCE, "left"
    ).withColumn("is_selected", F.lit(True))
    countries = requested_countries(scopes).withColumn("is_requested", F.lit(True))
    enriched = lookup(
        observations,
        scopes.select("run_id", "start_year", "end_year"),
        ["run_id"],
        "inner",
    )
    enriched = lookup(
        lookup(enriched, countries, ["run_id", "country_code"]),
        indicators,
        RUN_INDICATOR,
    )

    def is_out_of_scope(dimension: Column) -> Column:
        members = F.try_element_at("allowed", concept_key(dimension["key"]))
        return ~F.coalesce(
            F.array_contains(members, dimension["value"]["id"]), F.lit(False)
        )

    dimensions = F.map_entries(
        F.from_json("dimensions_json", f"map<string, {REF_TYPE}>")
    )
    scope_status = first_matching_rule(
        other_indicator="is_selected IS NULL",
        other_country="is_requested IS NULL",
        other_year="(year BETWEEN start_year AND end_year) IS NOT TRUE",
        other_slice=(F.col("dimension_count") > 0)
        & F.exists(dimensions, is_out_of_scope),
        otherwise="kept",
    )
    return enriched.select(*observations.columns, scope_status.alias("verdict"))


def _get_requested_dimensions(
    scopes: DataFrame, selected_indicators: DataFrame, concepts: DataFrame
) -> DataFrame:
    """Return the extra dimensions of selected sources, plus any dimension referenced by a filter."""
    filters = scopes.select("run_id", F.posexplode("dimension_filters")).select(
        "run_id",
        "col.source_id",
        concept_key("col.concept").alias("concept_key"),
        F.col("pos").alias("filter_no"),
        F.coalesce(non_blank_items("col.members"), F.array()).alias("asked"),
    )
    extra_dimensions = concepts.withColumn(
        "concept", F.explode("extra_concepts")
    ).select(*RUN_SOURCE, concept_key("concept").alias("concept_key"))
    dimensions = (
        union_all(filters, extra_dimensions)
        .groupBy(*RUN_CONCEPT)
        .agg(
            F.max_by("asked", "filter_no").alias("asked"),
            F.expr("bool_or(filter_no IS NULL) AS is_extra"),
        )
    )
    sources = selected_indicators.groupBy(*RUN_SOURCE).agg(
        F.lit(True).alias("is_selected")
    )
    return (
        dimensions.join(sources, RUN_SOURCE, "left")
        .withColumns(
            {
                "is_selected": F.expr("is_selected IS NOT NULL"),
                "has_filter": F.expr("asked IS NOT NULL"),
                "takes_all": F.expr("(asked IN (array('all'), array('ALL'))) IS TRUE"),
            }
        )
        .filter("has_filter OR is_selected")
    )


def _get_catalog_items(catalog_records: DataFrame) -> DataFrame:
    """Return the ``kind`` and ``code`` of every country, source-specific country and indicator in the catalogs."""
    kind = first_matching_rule(
        country="endpoint = 'countries'",
        indicator="endpoint = 'indicators'",
        source_country=(F.col("endpoint") == "variables")
        & (concept_key("subject") == "country"),
    )
    catalog_items = catalog_records.withColumn("kind", kind).filter("kind IS NOT NULL")
    return with_fields(
        catalog_items, "raw", "record", f"id: string, region: {REF_TYPE}"
    ).select(
        "run_id",
        "kind",
        F.concat_ws(
            ":", F.expr("if(kind = 'country', NULL, source_id)"), code("raw.id")
        ).alias("code"),
        is_aggregate("raw.region").alias("is_aggregate"),
        F.lit(True).alias("is_offered"),
    )
