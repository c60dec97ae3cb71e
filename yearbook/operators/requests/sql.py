"""DuckDB SQL definitions of the tool request results."""

from yearbook.operators.analytics.sql import (
    DISTANCES,
    RUN_REVISIONS,
    mean_rank,
    trends_sql,
)
from yearbook.operators.marts.sql import METRIC_CATALOG, SLICES
from yearbook.operators.serving.sql import (
    COUNTRY_SNAPSHOT,
    DATA_QUALITY,
    INDICATOR_CATALOG,
    INDICATOR_TIMESERIES,
)
from yearbook.operators.sql import (
    ACTIVE_FACTS,
    ACTIVE_INDICATORS,
    ACTIVE_RUN,
    METRIC,
    SERIES,
    clean,
    correlation,
    trim,
)

_SERIES_ORDER = "country_code, source_id, indicator_code, dimensions_json"

_REQUESTED_METRICS = f"""
SELECT request_id, metric_no, {clean("m.selector")} AS selector,
       list_transform(
           coalesce(m.dimensions, []),
           lambda d: struct_pack(concept := {clean("d.concept")}, member := {clean("d.member")})
       ) AS asked
FROM (
    SELECT request_id, generate_subscripts(metrics, 1)::INT AS metric_no, unnest(metrics) AS m
    FROM (SELECT DISTINCT * FROM tool_requests)
)
"""

_METRICS_WITH_STATUS = f"""
WITH stored AS (
    SELECT {METRIC}, i.alias, wide_column, list_transform(entries, lambda e: e.key) AS concepts,
           flatten(list_transform(entries, lambda e: list_transform(
               if(json_type(e.value) = 'OBJECT', [e.value ->> '$.id', e.value ->> '$.value'], [e.value ->> '$']),
               lambda name: struct_pack(concept := e.key, member := name)
           ))) AS names
    FROM (SELECT *, unnest(slices) AS dimensions_json FROM ({INDICATOR_CATALOG})) i
    JOIN ({SLICES}) USING (dimensions_json)
    LEFT JOIN (SELECT *, dimension_signature AS dimensions_json FROM ({METRIC_CATALOG})) USING ({METRIC})
), candidates AS (
    SELECT *, concepts = list_sort(list_distinct(list_transform(asked, lambda d: d.concept)))
              AND list_has_all(names, asked) AND json_type(try_cast(dimensions_json AS JSON)) = 'OBJECT' AS fits
    FROM ({_REQUESTED_METRICS}) LEFT JOIN stored ON if(
        regexp_full_match(selector, '[0-9]+:[A-Za-z0-9._-]+'),
        try_cast(split_part(selector, ':', 1) AS BIGINT) = source_id AND split_part(selector, ':', 2) = indicator_code,
        selector IN (indicator_code, alias, wide_column)
    )
), judged AS (
    SELECT request_id, metric_no, selector,
           CASE count(DISTINCT (source_id, indicator_code)) FILTER (fits)
               WHEN 0 THEN if(count(source_id) > 0 AND len(asked) = 0, 'dimension_required', 'metric_not_found')
               WHEN 1 THEN 'ok' ELSE 'ambiguous_metric' END AS status,
           if(status = 'ok', min(struct_pack({METRIC})) FILTER (fits), NULL) AS metric,
           list_sort(list(DISTINCT struct_pack(source_id, indicator_code)) FILTER (fits)) AS indicators,
           list_sort(list(DISTINCT dimensions_json) FILTER (source_id IS NOT NULL)) AS slices
    FROM candidates GROUP BY request_id, metric_no, selector, asked
)
FROM judged
"""

RESOLVED_METRICS = f"SELECT request_id, metric_no, selector, status, metric.* FROM ({_METRICS_WITH_STATUS})"

METRIC_CHOICES = f"""
SELECT request_id, metric_no, selector, status,
       CASE WHEN status = 'ambiguous_metric' THEN 'indicator' WHEN slices IS NOT NULL THEN 'slice' END AS choice_kind,
       if(choice_kind = 'indicator', [i.source_id || ':' || i.indicator_code FOR i IN indicators],
          coalesce(slices, [])) AS choices
FROM ({_METRICS_WITH_STATUS}) WHERE status != 'ok'
"""

_REQUESTS = f"""
SELECT DISTINCT * REPLACE (list_transform(countries, lambda c: upper({clean("c")})) AS countries) FROM tool_requests
"""

REQUEST_STATUS = f"""
WITH requests AS ({_REQUESTS}), blank AS (
    SELECT request_id FROM ({_REQUESTED_METRICS})
    WHERE selector = '' OR len(list_filter(asked, lambda d: d.concept = '' OR d.member = '')) > 0
), absent AS (
    SELECT request_id, list_sort(list(DISTINCT country_code)) AS codes
    FROM (SELECT request_id, unnest(countries) AS country_code FROM requests)
    ANTI JOIN ({ACTIVE_FACTS}) USING (country_code) GROUP BY ALL
), unresolved AS (
    SELECT request_id, arg_min(status, metric_no) AS fault FROM ({RESOLVED_METRICS}) WHERE status != 'ok' GROUP BY ALL
), judged AS (
    SELECT request_id, codes, CASE
        WHEN coalesce(tool, '') NOT IN ('timeseries', 'snapshot', 'trend', 'compare', 'correlation', 'data_quality')
          OR coalesce(len(countries), 0) NOT BETWEEN 1 AND 50 OR coalesce(len(metrics), 0) NOT BETWEEN 1 AND 20
          OR tool = 'trend' AND (len(countries) != 1 OR len(metrics) != 1)
          OR tool = 'compare' AND (len(countries) < 2 OR len(metrics) != 1)
          OR tool = 'correlation' AND len(metrics) != 2
          OR len(list_filter(countries, lambda c: NOT regexp_full_match(c, '[A-Z][A-Z][A-Z]+'))) > 0
          OR request_id IN (FROM blank)
          OR len(list_filter([start_year, end_year, year], lambda y: y NOT BETWEEN 1800 AND 2200)) > 0
          OR end_year::BIGINT - start_year NOT BETWEEN 0 AND 99
          OR mode NOT IN ('common_year', 'latest_available', 'year')
          OR tool = 'snapshot' AND (year IS NULL) = (coalesce(mode, '') = 'year')
          OR method NOT IN ('pearson', 'spearman') OR min_observations NOT BETWEEN 3 AND 50000 THEN 'invalid_request'
        WHEN codes IS NOT NULL THEN 'country_not_found' ELSE coalesce(fault, 'ok') END AS status
    FROM requests LEFT JOIN absent USING (request_id) LEFT JOIN unresolved USING (request_id)
)
SELECT request_id, status, if(status = 'country_not_found', codes, []) AS missing_countries FROM judged
"""


def _requested_series_sql(tool: str) -> str:
    """Return SQL for one row per valid ``tool`` request, country and metric. Pass '%' to match all tools."""
    return f"""
    SELECT * EXCLUDE (countries, metrics, year), year AS asked_year, unnest(list_distinct(countries)) AS country_code
    FROM ({_REQUESTS}) SEMI JOIN (FROM ({REQUEST_STATUS}) WHERE status = 'ok') USING (request_id)
    JOIN (SELECT request_id, {METRIC}, list(metric_no) AS sides FROM ({RESOLVED_METRICS}) GROUP BY ALL)
    USING (request_id)
    WHERE tool LIKE '{tool}'
    """


# Facts within each series' requested period. The enclosing query must define a relation named `asked`.
_POINTS = f"""
SELECT * FROM asked JOIN ({INDICATOR_TIMESERIES}) USING ({SERIES})
WHERE year BETWEEN coalesce(start_year, 0) AND coalesce(end_year, 9999)
"""

TIMESERIES = f"""
WITH asked AS ({_requested_series_sql("timeseries")})
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY {_SERIES_ORDER}, year)::INT AS position, run_id,
       {SERIES}, year, value, is_missing, indicator_alias, indicator_name, indicator_name_ru, indicator_category, unit,
       display_unit, country_name, nullif({trim("region_name")}, '') AS region_name,
       nullif({trim("income_level_name")}, '') AS income_level_name
FROM ({_POINTS}) QUALIFY count(*) OVER (PARTITION BY request_id) <= 50000
"""

SERIES_COVERAGE = f"""
WITH asked AS ({_requested_series_sql("timeseries")}), found AS (
    SELECT request_id, {SERIES}, min(year) AS low, max(year) AS high, count(*) AS facts,
           list(year) FILTER (value IS NOT NULL) AS with_value
    FROM ({_POINTS}) GROUP BY ALL
), compared AS (
    SELECT *, coalesce(range(coalesce(start_year, low), coalesce(end_year, high) + 1), [])::INT[] AS expected,
           coalesce(with_value, []) AS present
    FROM asked LEFT JOIN found USING (request_id, {SERIES})
)
SELECT request_id, {SERIES}, len(expected)::INT AS expected_years, coalesce(facts, 0)::INT AS row_count,
       len(present)::INT AS non_null_count, len(present) / greatest(len(expected), 1) AS coverage_ratio,
       list_filter(expected, lambda y: NOT list_contains(present, y)) AS missing_years
FROM compared
"""

LATEST_COMMON_YEAR = f"""
WITH asked AS (SELECT *, count(*) OVER (PARTITION BY request_id)::INT AS expected_pairs FROM ({_requested_series_sql("snapshot")})),
common AS (
    SELECT request_id, year FROM asked JOIN ({ACTIVE_FACTS}) USING ({SERIES})
    GROUP BY request_id, year, expected_pairs HAVING count(value) = expected_pairs
)
SELECT request_id, expected_pairs, max(year) AS common_year, count(year)::INT AS common_year_count
FROM (SELECT DISTINCT request_id, expected_pairs FROM asked) LEFT JOIN common USING (request_id) GROUP BY ALL
"""

SNAPSHOTS = f"""
WITH asked AS (SELECT * REPLACE (coalesce(mode, 'common_year') AS mode) FROM ({_requested_series_sql("snapshot")}))
SELECT request_id, mode, run_id, {SERIES}, observation_year, value, indicator_name, unit, display_unit, country_name
FROM asked JOIN ({COUNTRY_SNAPSHOT}) USING ({SERIES}) WHERE mode = 'latest_available'
UNION ALL
SELECT request_id, mode, run_id, {SERIES}, year, value, indicator_name, unit, display_unit, country_name
FROM asked JOIN ({LATEST_COMMON_YEAR}) USING (request_id) JOIN ({INDICATOR_TIMESERIES}) USING ({SERIES})
WHERE year = CASE mode WHEN 'year' THEN asked_year WHEN 'common_year' THEN common_year END
"""

MISSING_PAIRS = f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY {_SERIES_ORDER})::INT AS position, {SERIES},
       concat_ws(':', {_SERIES_ORDER}) AS pair, count(*) OVER (PARTITION BY request_id)::INT AS missing_count
FROM ({_requested_series_sql("snapshot")}) ANTI JOIN (FROM ({SNAPSHOTS}) WHERE value IS NOT NULL) USING (request_id, {SERIES})
"""

TRENDS = f"""
WITH asked AS ({_requested_series_sql("trend")}), points AS ({_POINTS}), evidence AS (
    SELECT request_id, list(year ORDER BY year) AS years, list(value ORDER BY year) AS amounts FROM points GROUP BY ALL
)
SELECT request_id, if(years IS NULL, 'no_data', 'ok') AS status, ({ACTIVE_RUN}) AS run_id, {SERIES}, unit,
       t.* EXCLUDE (request_id) REPLACE (
           coalesce(observation_count, 0) AS observation_count, coalesce(missing_count, 0) AS missing_count,
           coalesce(warnings, []) AS warnings
       ),
       coalesce(years, []) AS evidence_years, coalesce(amounts, []) AS evidence_values
FROM asked LEFT JOIN ({trends_sql("points", "request_id")}) t USING (request_id) LEFT JOIN evidence USING (request_id)
LEFT JOIN ({ACTIVE_INDICATORS}) USING (source_id, indicator_code)
"""

COMPARISONS = f"""
WITH asked AS ({_requested_series_sql("compare")}), points AS (
    SELECT request_id, country_code, year, value, count(DISTINCT country_code) OVER (PARTITION BY request_id) AS present
    FROM asked JOIN ({ACTIVE_FACTS}) USING ({SERIES})
), common AS (
    SELECT request_id, max(year) AS common_year
    FROM (SELECT request_id, year FROM points GROUP BY request_id, year, present HAVING count(value) = present)
    GROUP BY ALL
), ranked AS (
    SELECT request_id, country_code, {METRIC}, year, value,
           if(value IS NULL, NULL, dense_rank() OVER (w ORDER BY if(descending IS FALSE, value, -value))) AS rank,
           avg(value) OVER w AS mean, median(value) OVER w AS median
    FROM (SELECT *, coalesce(asked_year, common_year) AS year FROM asked LEFT JOIN common USING (request_id))
    LEFT JOIN points USING (request_id, country_code, year) WINDOW w AS (PARTITION BY request_id)
)
SELECT *, {DISTANCES} FROM ranked
"""

CORRELATIONS = f"""
WITH asked AS ({_requested_series_sql("correlation")}), points AS ({_POINTS}), pairs AS (
    SELECT request_id, country_code, year,
           if(a.method = 'spearman', {mean_rank("a.value", "request_id")}, a.value) AS x,
           if(a.method = 'spearman', {mean_rank("b.value", "request_id")}, b.value) AS y
    FROM points a JOIN points b USING (request_id, country_code, year)
    WHERE list_contains(a.sides, 1) AND list_contains(b.sides, 2) AND a.value IS NOT NULL AND b.value IS NOT NULL
), keys AS (
    SELECT request_id, count(DISTINCT (country_code, year)) AS key_count, count(DISTINCT sides) AS found_sides
    FROM points GROUP BY ALL
), requests AS (
    SELECT DISTINCT request_id, coalesce(method, 'pearson') AS method, coalesce(min_observations, 3) AS needed,
           len(sides) = 2 AS is_same
    FROM asked
), measured AS (
    SELECT request_id, method, needed, is_same, key_count, found_sides, {correlation("x", "y")} AS r,
           count(x) AS sample_size, list_sort(list_distinct(list(country_code))) AS countries_used,
           list_sort(list_distinct(list(year))) AS years_used
    FROM requests LEFT JOIN keys USING (request_id) LEFT JOIN pairs USING (request_id) GROUP BY ALL
)
SELECT request_id, method,
       CASE WHEN is_same THEN 'same_metric' WHEN found_sides IS DISTINCT FROM 2 THEN 'no_data'
            WHEN sample_size < needed THEN 'too_few' WHEN r IS NULL THEN 'zero_variance' ELSE 'ok' END AS status,
       if(status = 'ok', r, NULL) AS coefficient, sample_size, coalesce(key_count, 0) - sample_size AS dropped_pairs,
       countries_used, years_used,
       if(len(countries_used) > 1 AND len(years_used) > 1, ['not_causation', 'pooled'], ['not_causation']) AS warnings
FROM measured
"""

SERIES_QUALITY = f"""
SELECT request_id, {SERIES}, row_count IS NOT NULL AS is_present, row_count, non_null_count, null_count, expected_years,
       coverage_ratio, first_available_year, latest_available_year,
       (count(*) FILTER (row_count IS NULL) OVER (PARTITION BY request_id))::INT AS absent_series,
       (count(*) FILTER (coverage_ratio < 1) OVER (PARTITION BY request_id))::INT AS incomplete_series
FROM ({_requested_series_sql("data_quality")}) LEFT JOIN ({DATA_QUALITY}) USING ({SERIES})
"""

_CHANGE_TYPES = ("added", "removed", "filled", "withdrawn", "revised")

REVISION_IMPACT = f"""
WITH asked AS ({_requested_series_sql("%")}), touching AS (
    FROM asked JOIN ({RUN_REVISIONS}) USING ({SERIES})
    WHERE CASE WHEN tool IN ('snapshot', 'compare') THEN year = coalesce(asked_year, year)
               ELSE tool = 'data_quality' OR year BETWEEN coalesce(start_year, 0) AND coalesce(end_year, 9999) END
)
SELECT request_id, tool, count(change) > 0 AS is_affected,
       {", ".join(f"count(*) FILTER (change = '{change}') AS {change}" for change in _CHANGE_TYPES)},
       count(DISTINCT ({SERIES})) FILTER (change IS NOT NULL) AS changed_series,
       list_sort(list_distinct(list(year))) AS changed_years, max(abs(percent_revision)) AS max_revision_percent
FROM (SELECT DISTINCT request_id, tool FROM asked) LEFT JOIN touching USING (request_id, tool) GROUP BY ALL
"""
