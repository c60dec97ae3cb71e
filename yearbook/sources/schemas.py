"""Explicit schemas for the input tables, so that reads never rely on schema inference."""

INGEST_SCOPES = """
    run_id STRING, started_at TIMESTAMP, country_codes ARRAY<STRING>, indicator_selectors ARRAY<STRING>,
    dimension_filters ARRAY<STRUCT<source_id: BIGINT, concept: STRING, members: ARRAY<STRING>>>,
    start_year INT, end_year INT, exclude_aggregates BOOLEAN
"""

API_PAGES = """
    page_id BIGINT, run_id STRING, request_id BIGINT, endpoint STRING, source_id BIGINT, subject STRING,
    requested_page INT, http_status INT, fetched_at TIMESTAMP, body STRING
"""

INDICATOR_REGISTRY = """
    alias STRING, source_id BIGINT, code STRING, name_ru STRING, category STRING, role STRING, enabled BOOLEAN,
    unit STRING, display_unit STRING
"""

MART_SETTINGS = (
    "line_no BIGINT, kind STRING, name STRING, content STRING, round_digits INT"
)

COUNTRY_LABELS = "country_code STRING, country_label STRING"

COUNTRY_GROUPS = (
    "group_key STRING, name_ru STRING, description STRING, countries ARRAY<STRING>"
)

SETTINGS_DRAFTS = f"""
    draft_id BIGINT, saved_at TIMESTAMP, registry_entries ARRAY<STRUCT<{INDICATOR_REGISTRY}>>,
    mart_entries ARRAY<STRUCT<kind: STRING, name: STRING, content: STRING, round_digits: INT>>,
    label_entries ARRAY<STRUCT<{COUNTRY_LABELS}>>, group_entries ARRAY<STRUCT<{COUNTRY_GROUPS}>>
"""

ETL_RUN = "run_id STRING, loaded_at TIMESTAMP, source_path STRING, status STRING"

DIM_COUNTRY = """
    run_id STRING, country_code STRING, iso2_code STRING, country_name STRING, region_code STRING,
    region_name STRING, admin_region_code STRING, admin_region_name STRING, income_level_code STRING,
    income_level_name STRING, lending_type_code STRING, lending_type_name STRING, capital_city STRING,
    longitude DOUBLE, latitude DOUBLE, is_aggregate BOOLEAN, loaded_at TIMESTAMP
"""

DIM_INDICATOR = """
    run_id STRING, source_id BIGINT, source_name STRING, indicator_code STRING, indicator_name STRING,
    source_unit STRING, alias STRING, name_ru STRING, category STRING, category_source STRING, role STRING,
    unit STRING, display_unit STRING, unit_source STRING, is_registered BOOLEAN, source_note STRING,
    source_organization STRING, topic_ids STRING, topic_names STRING, loaded_at TIMESTAMP
"""

FACT_OBSERVATION = """
    run_id STRING, source_id BIGINT, indicator_code STRING, indicator_name STRING, indicator_alias STRING,
    indicator_name_ru STRING, indicator_category STRING, category_source STRING, indicator_role STRING,
    country_code STRING, country_name STRING, year INT, value DOUBLE, dimensions_json STRING, dimension_count INT,
    source_unit STRING, unit STRING, display_unit STRING, unit_source STRING, is_registered BOOLEAN,
    observation_status STRING, decimal_scale INT, is_missing BOOLEAN, loaded_at TIMESTAMP
"""

TOOL_REQUESTS = """
    request_id BIGINT, received_at TIMESTAMP, tool STRING, countries ARRAY<STRING>,
    metrics ARRAY<STRUCT<selector: STRING, dimensions: ARRAY<STRUCT<concept: STRING, member: STRING>>>>,
    start_year INT, end_year INT, year INT, mode STRING, method STRING, min_observations INT, descending BOOLEAN
"""

SAVED_SEARCHES = """
    search_id BIGINT, kind STRING, query_text STRING, region STRING, income_level STRING, categories ARRAY<STRING>,
    max_results INT
"""

SCHEMAS_BY_TABLE = {
    "ingest_scopes": INGEST_SCOPES,
    "api_pages": API_PAGES,
    "indicator_registry": INDICATOR_REGISTRY,
    "mart_settings": MART_SETTINGS,
    "country_labels": COUNTRY_LABELS,
    "country_groups": COUNTRY_GROUPS,
    "settings_drafts": SETTINGS_DRAFTS,
    "etl_run": ETL_RUN,
    "dim_country": DIM_COUNTRY,
    "dim_indicator": DIM_INDICATOR,
    "fact_observation": FACT_OBSERVATION,
    "tool_requests": TOOL_REQUESTS,
    "saved_searches": SAVED_SEARCHES,
}


def columns(schema: str) -> dict[str, str]:
    """Parse a DDL schema into an ordered mapping of column name to type. Nested types are not supported."""
    return dict(column.split() for column in schema.split(","))
