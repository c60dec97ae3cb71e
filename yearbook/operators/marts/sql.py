"""DuckDB SQL equivalents of the marts. Slice JSON is canonicalized two levels deep, matching the stored facts."""

from yearbook.operators.sql import (
    ACTIVE_COUNTRIES,
    ACTIVE_FACTS,
    ACTIVE_INDICATORS,
    METRIC,
    clean,
    trim,
    slugify,
)


def _slug(expr: str) -> str:
    return f"coalesce(nullif({slugify(expr, '_')}, ''), 'metric')"


def _sorted_entries(json_expr: str) -> str:
    return f"list_sort(map_entries(try_cast({json_expr} AS MAP(VARCHAR, JSON))))"


_MEMBER_TEXT = """
if(json_type(e.value) = 'OBJECT',
   coalesce(nullif(e.value ->> '$.id', ''), nullif(e.value ->> '$.value', ''), 'unknown'), e.value ->> '$')
"""

SLICES = f"""
WITH spellings AS (
    SELECT dimensions_json, count(*) AS row_count, count(DISTINCT run_id) AS run_count,
           try_cast(coalesce(nullif(nullif({trim("dimensions_json")}, ''), 'null'), '{{}}') AS JSON) AS doc
    FROM fact_observation GROUP BY dimensions_json
), opened AS (
    SELECT *, CASE WHEN json_type(doc) = 'OBJECT' THEN {_sorted_entries("doc")} END AS entries FROM spellings
)
SELECT dimensions_json,
       CASE WHEN doc IS NULL THEN 'invalid_json' WHEN entries IS NULL THEN 'not_object' ELSE 'ok' END AS status,
       '{{' || array_to_string(list_transform(entries, lambda e: to_json(e.key) || ':' || coalesce(
           to_json(map_from_entries({_sorted_entries("e.value")})), e.value, 'null'
       )), ',') || '}}' AS dimension_signature,
       len(entries)::INT AS concept_count, row_count, run_count, entries,
       array_to_string(
           list_transform(entries, lambda e: '__' || {_slug("e.key")} || '_' || {_slug(_MEMBER_TEXT)}), ''
       ) AS suffix
FROM opened
"""

DIMENSION_SIGNATURES = f"SELECT * EXCLUDE (entries, suffix) FROM ({SLICES})"

FACTS_WITH_SIGNATURES = f"""
SELECT f.*, source_id || ':' || indicator_code AS metric_key, dimension_signature, suffix
FROM ({ACTIVE_FACTS}) f JOIN ({SLICES}) USING (dimensions_json)
"""

METRIC_CATALOG = f"""
WITH based AS (
    SELECT metric_key, dimension_signature, source_id, indicator_code, source_name, alias, name_ru, category, role,
           coalesce(
               content, nullif(regexp_extract({trim("alias")}, '^[a-z][a-z0-9_]*$'), ''),
               's' || source_id || '_' || {_slug("indicator_code")}
           ) AS base_column,
           suffix
    FROM (SELECT DISTINCT source_id, indicator_code, metric_key, dimension_signature, suffix FROM ({FACTS_WITH_SIGNATURES}))
    LEFT JOIN ({ACTIVE_INDICATORS}) USING (source_id, indicator_code)
    LEFT JOIN mart_settings ON kind = 'column_alias' AND name = metric_key
)
SELECT * EXCLUDE (suffix), base_column || suffix || if(
    row_number() OVER (PARTITION BY base_column || suffix ORDER BY source_id, indicator_code, dimension_signature) = 1,
    '', '__' || sha1(metric_key || '|' || dimension_signature)[:8]
) AS wide_column
FROM based
"""

_BACKFILL_EXPRESSIONS = {
    name: f"if({clean(f'f.{name}')} = '', i.{name}, f.{name}) AS {name}"
    for name in ("indicator_name", "unit", "display_unit")
}

LONG_MART = f"""
SELECT country_code, c.country_name, country_label, region_name, income_level_name, latitude, longitude, year,
       source_id, i.source_name, indicator_code, {_BACKFILL_EXPRESSIONS["indicator_name"]}, metric_key, i.alias, i.name_ru,
       i.category, i.role, value, {_BACKFILL_EXPRESSIONS["unit"]}, {_BACKFILL_EXPRESSIONS["display_unit"]}, dimensions_json,
       dimension_signature, wide_column, is_missing, f.run_id, f.loaded_at
FROM ({FACTS_WITH_SIGNATURES}) f JOIN ({METRIC_CATALOG}) USING (source_id, indicator_code, metric_key, dimension_signature)
LEFT JOIN ({ACTIVE_INDICATORS}) i USING (source_id, indicator_code)
LEFT JOIN ({ACTIVE_COUNTRIES}) c USING (country_code) LEFT JOIN country_labels USING (country_code)
"""

WIDE_MART = f"""
WITH facts AS ({LONG_MART}), grid AS (
    SELECT country_code, unnest((SELECT range(min(year), max(year) + 1) FROM facts))::INT AS year,
           (SELECT list(wide_column ORDER BY source_id, indicator_code, dimension_signature)
            FROM ({METRIC_CATALOG})) AS names
    FROM (SELECT DISTINCT country_code FROM facts)
), filled AS (
    SELECT country_code, year, count(value) AS filled_cells, map(list(wide_column), list(value)) AS by_name
    FROM facts GROUP BY ALL
)
SELECT country_code, country_label, country_name, region_name, income_level_name, lending_type_name, capital_city,
       longitude, latitude, year, coalesce(filled_cells, 0)::INT AS value_count,
       list_transform(names, lambda name: by_name[name]) AS cells
FROM grid LEFT JOIN filled USING (country_code, year)
LEFT JOIN ({ACTIVE_COUNTRIES}) USING (country_code) LEFT JOIN country_labels USING (country_code)
"""

SELECTED_METRICS = f"""
WITH indicators AS (
    SELECT source_id || ':' || indicator_code AS metric_key, alias, indicator_code,
           count(DISTINCT dimensions_json) AS slices, count(*) AS facts
    FROM ({ACTIVE_FACTS}) LEFT JOIN ({ACTIVE_INDICATORS}) USING (source_id, indicator_code) GROUP BY ALL
), matched AS (
    SELECT *, list_position([metric_key, alias, indicator_code], selector) AS tier
    FROM (SELECT line_no, {trim("content")} AS selector FROM mart_settings WHERE kind = 'selector' AND selector != '')
    LEFT JOIN indicators ON selector IN (metric_key, alias, indicator_code)
    QUALIFY rank() OVER (PARTITION BY line_no ORDER BY tier) = 1
)
SELECT line_no, selector, ['metric_key', 'alias', 'code'][tier] AS matched_by,
       CASE count(tier) WHEN 0 THEN 'not_found' WHEN 1 THEN 'ok' ELSE 'ambiguous' END AS status,
       if(count(tier) = 1, min(metric_key), NULL) AS metric_key, if(count(tier) = 1, min(slices), NULL) AS slice_count,
       if(count(tier) = 1, min(facts), NULL) AS row_count
FROM matched GROUP BY line_no, selector, tier
"""

SCOPED_MART = f"""
SELECT run_id, metric_key, {METRIC}, country_code, year, dimension_signature, value
FROM ({FACTS_WITH_SIGNATURES})
WHERE year BETWEEN 2010 AND 2020 AND country_code IN (SELECT unnest(countries) FROM country_groups)
  AND metric_key IN (SELECT metric_key FROM ({SELECTED_METRICS}))
"""
