"""DuckDB reference queries for the views, catalogs and searches."""

from yearbook.operators.sql import (
    ACTIVE_COUNTRIES,
    ACTIVE_FACTS,
    ACTIVE_INDICATORS,
    ACTIVE_RUN,
    OBSERVATION,
    SERIES,
    clean,
    trim,
)

_DIMENSION_JOINS = f"""
LEFT JOIN ({ACTIVE_INDICATORS}) i USING (run_id, source_id, indicator_code)
LEFT JOIN ({ACTIVE_COUNTRIES}) c USING (run_id, country_code)
"""
_LABELS = """
i.indicator_name, i.name_ru AS indicator_name_ru, i.category AS indicator_category, i.unit, i.display_unit,
c.country_name, region_name, income_level_name, longitude, latitude
"""

RUN_SUMMARY = f"""
SELECT run_id, r.loaded_at, count(DISTINCT country_code) AS country_count,
       count(DISTINCT source_id || ':' || indicator_code) AS indicator_count, count(year) AS observation_count,
       min(year) AS start_year, max(year) AS end_year, list_sort(list_distinct(list(source_id))) AS source_ids
FROM etl_run r LEFT JOIN fact_observation USING (run_id) WHERE run_id = ({ACTIVE_RUN}) GROUP BY ALL
"""

INDICATOR_TIMESERIES = f"""
SELECT run_id, {OBSERVATION}, value, coalesce(alias, f.indicator_alias) AS indicator_alias, {_LABELS},
       dimension_count, is_missing, f.loaded_at
FROM ({ACTIVE_FACTS}) f {_DIMENSION_JOINS}
"""

COUNTRY_YEAR = f"""
SELECT run_id, country_code, country_name, region_name, income_level_name, longitude, latitude, year, source_id,
       indicator_code, indicator_alias, indicator_name, indicator_name_ru, indicator_category, unit, display_unit,
       value, dimensions_json, is_missing
FROM ({INDICATOR_TIMESERIES})
"""

COUNTRY_SNAPSHOT = f"""
SELECT run_id, {SERIES}, if(value IS NULL, NULL, year) AS observation_year, value, alias AS indicator_alias, {_LABELS}
FROM ({ACTIVE_FACTS}) {_DIMENSION_JOINS}
QUALIFY row_number() OVER (PARTITION BY {SERIES} ORDER BY value IS NULL, year DESC) = 1
"""

DATA_QUALITY = f"""
WITH facts AS (SELECT *, max(year) OVER () - min(year) OVER () + 1 AS expected_years FROM ({ACTIVE_FACTS}))
SELECT run_id, {SERIES}, alias AS indicator_alias, i.indicator_name, category AS indicator_category, c.country_name,
       count(*) AS row_count, count(value) AS non_null_count, count(*) - count(value) AS null_count, expected_years,
       round_even(10000 * count(value) / max(expected_years), 0) / 10000 AS coverage_ratio,
       min(year) FILTER (value IS NOT NULL) AS first_available_year,
       max(year) FILTER (value IS NOT NULL) AS latest_available_year
FROM facts {_DIMENSION_JOINS} GROUP BY ALL
"""

COUNTRY_CATALOG = f"""
SELECT run_id, country_code, country_name, nullif({trim("region_name")}, '') AS region_name,
       nullif({trim("income_level_name")}, '') AS income_level_name, country_label, longitude, latitude
FROM (SELECT DISTINCT run_id, country_code FROM ({ACTIVE_FACTS}))
LEFT JOIN dim_country USING (run_id, country_code) LEFT JOIN country_labels USING (country_code)
"""

INDICATOR_CATALOG = f"""
SELECT run_id, source_id, indicator_code, source_id || ':' || indicator_code AS metric_key,
       coalesce(min(i.alias), min(indicator_alias)) AS alias, i.indicator_name, name_ru AS indicator_name_ru, category,
       i.unit, i.display_unit, list_sort(list(DISTINCT dimensions_json)) AS slices
FROM ({ACTIVE_FACTS}) LEFT JOIN dim_indicator i USING (run_id, source_id, indicator_code) GROUP BY ALL
"""

_SEARCHES = f"""
SELECT search_id, kind, lower({clean("query_text")}) AS query, lower({clean("region")}) AS region,
       lower({clean("income_level")}) AS income_level, coalesce(max_results, 20) AS wanted,
       list_filter(list_transform(coalesce(categories, []), lambda c: lower({clean("c")})), lambda c: c != '') AS among
FROM saved_searches WHERE wanted BETWEEN 1 AND 100
"""

COUNTRY_SEARCHES = f"""
WITH found AS (
    SELECT *, CASE WHEN query = '' THEN 3 WHEN lower(country_code) = query THEN 0
                   WHEN lower(country_name) = query THEN 1 WHEN starts_with(lower(country_name), query) THEN 2
                   ELSE 3 END AS tier
    FROM ({_SEARCHES}) JOIN ({COUNTRY_CATALOG})
      ON contains(lower(country_code), query) OR contains(lower(country_name), query)
      OR contains(lower(country_label), query)
    WHERE kind = 'countries' AND (region = '' OR region = lower(region_name))
      AND (income_level = '' OR income_level = lower(income_level_name))
)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY tier, country_name NULLS LAST, country_code)::INT AS position,
       tier, country_code, country_name, region_name, income_level_name, country_label
FROM found QUALIFY position <= wanted
"""

INDICATOR_SEARCHES = f"""
WITH found AS (
    SELECT *, CASE WHEN lower(indicator_code) = query THEN 0 WHEN lower(alias) = query THEN 1 ELSE 2 END AS tier
    FROM ({_SEARCHES}) JOIN ({INDICATOR_CATALOG})
      ON contains(lower(indicator_code), query) OR contains(lower(alias), query)
      OR contains(lower(indicator_name), query) OR contains(lower(indicator_name_ru), query)
    WHERE kind = 'indicators' AND query != '' AND (len(among) = 0 OR list_contains(among, lower(category)))
)
SELECT search_id,
       row_number() OVER (
           PARTITION BY search_id ORDER BY tier, indicator_name NULLS LAST, source_id, indicator_code
       )::INT AS position,
       tier, source_id, indicator_code, alias, indicator_name, indicator_name_ru, category, unit, slices
FROM found QUALIFY position <= wanted
"""
