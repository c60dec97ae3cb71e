"""DuckDB SQL equivalents of the run-level analytics queries."""

from yearbook.operators.sql import (
    ACTIVE_COUNTRIES,
    ACTIVE_FACTS,
    METRIC,
    OBSERVATION,
    REGISTRY,
    SERIES,
    clean,
    correlation,
)


def annualized_changes_sql(relation: str, key: str) -> str:
    """Build a query for the annualized changes per ``key`` in ``relation``."""
    return f"""
    SELECT *, 100 * (pow(value / previous_value, 1 / (year - previous_year)) - 1) AS change_percent
    FROM (
        SELECT {key}, year, value, lag(year) OVER w AS previous_year, lag(value) OVER w AS previous_value
        FROM {relation} WHERE value IS NOT NULL WINDOW w AS (PARTITION BY {key} ORDER BY year)
    )
    WHERE previous_value > 0 AND value >= 0
    """


def trends_sql(relation: str, key: str) -> str:
    """Build a query for the trend statistics per ``key`` in ``relation``."""
    return f"""
    SELECT {key}, y0 AS start_year, y1 AS end_year, v0 AS start_value, v1 AS end_value, n::INT AS observation_count,
           if(n = 0, fact_count, y1 - y0 + 1 - n)::INT AS missing_count,
           CASE WHEN n > 1 THEN v1 - v0 END AS absolute_change,
           CASE WHEN n > 1 AND v0 != 0 THEN 100 * (v1 - v0) / abs(v0) END AS percent_change,
           CASE WHEN n > 1 AND v0 > 0 AND v1 >= 0 THEN 100 * (pow(v1 / v0, 1 / (y1 - y0)) - 1) END AS cagr_percent,
           CASE WHEN n > 1 THEN (v1 - v0) / (y1 - y0) END AS average_annual_change,
           CASE WHEN n > 1 THEN slope END AS linear_slope_per_year, volatility_percent,
           if(n < 2, ['too_few_points'], list_where(
               ['zero_start', 'cagr_undefined', 'missing_years'],
               [v0 IS NOT DISTINCT FROM 0, cagr_percent IS NULL, missing_count > 0]
           )) AS warnings
    FROM (
        SELECT {key}, count(value) AS n, count(*) AS fact_count, regr_slope(value, year) AS slope,
               min(year) FILTER (value IS NOT NULL) AS y0, first(value ORDER BY year) FILTER (value IS NOT NULL) AS v0,
               max(year) FILTER (value IS NOT NULL) AS y1, last(value ORDER BY year) FILTER (value IS NOT NULL) AS v1
        FROM {relation} GROUP BY ALL
    ) LEFT JOIN (
        SELECT {key}, stddev_pop(change_percent) AS volatility_percent
        FROM ({annualized_changes_sql(relation, key)}) GROUP BY ALL HAVING count(*) > 1
    ) USING ({key})
    """


def _registered_facts_sql(registry_filter: str) -> str:
    return f"""
    SELECT * FROM ({ACTIVE_FACTS}) SEMI JOIN (FROM ({REGISTRY}) WHERE {registry_filter}) USING (source_id, indicator_code)
    WHERE dimensions_json = '{{}}'
    """


def _prefixed_metric_columns(alias: str) -> str:
    return ", ".join(
        f"{alias}.{column} AS {alias}_{column}" for column in METRIC.split(", ")
    )


VALUES = f"SELECT {OBSERVATION}, value FROM ({ACTIVE_FACTS}) WHERE value IS NOT NULL"

DISTANCES = """
value - mean AS difference_from_mean, value - median AS difference_from_median,
100 * (value - median) / abs(nullif(median, 0)) AS percent_difference_from_median
"""

ANNUALIZED_CHANGES = (
    f"WITH facts AS ({ACTIVE_FACTS}) {annualized_changes_sql('facts', SERIES)}"
)

SERIES_TRENDS = (
    f"WITH facts AS ({ACTIVE_FACTS}) {trends_sql('facts', f'run_id, {SERIES}')}"
)

GROWTH_LEADERS = f"""
SELECT {METRIC}, region_name,
       row_number() OVER (
           PARTITION BY {METRIC}, region_name ORDER BY round(cagr_percent, 6) DESC, country_code
       )::INT AS position,
       country_code, country_name, start_year, end_year, cagr_percent
FROM ({SERIES_TRENDS}) JOIN ({ACTIVE_COUNTRIES}) USING (country_code)
WHERE cagr_percent IS NOT NULL AND observation_count >= 10 AND {clean("region_name")} != '' QUALIFY position <= 10
"""

CHANGE_OUTLIERS = f"""
WITH centred AS (
    SELECT {OBSERVATION}, value, change_percent, median(change_percent) OVER (PARTITION BY {METRIC}) AS median_change
    FROM ({ANNUALIZED_CHANGES}) QUALIFY count(*) OVER (PARTITION BY {METRIC}) >= 20
)
SELECT *, 0.6745 * (change_percent - median_change) / mad AS score
FROM (SELECT *, median(abs(change_percent - median_change)) OVER (PARTITION BY {METRIC}) AS mad FROM centred)
WHERE mad >= 1e-9 AND abs(score) > 3.5
"""

COVERAGE_GAPS = f"""
WITH facts AS ({ACTIVE_FACTS}), years AS (
    SELECT *, unnest(range(low, high + 1))::INT AS year
    FROM (SELECT DISTINCT {SERIES}, min(year) OVER () AS low, max(year) OVER () AS high FROM facts)
), missing AS (
    SELECT *, year - row_number() OVER (PARTITION BY {SERIES} ORDER BY year) AS stretch
    FROM years LEFT JOIN facts USING ({OBSERVATION}) WHERE value IS NULL
)
SELECT {SERIES}, min(year) AS first_year, max(year) AS last_year, count(*)::INT AS year_count,
       (count(*) - count(run_id))::INT AS absent_count,
       ['inner', 'leading', 'trailing', 'whole'][1 + (first_year = low)::INT + 2 * (last_year = high)::INT] AS kind
FROM missing GROUP BY {SERIES}, stretch, low, high
"""

INTERPOLATED_VALUES = f"""
WITH points AS ({VALUES}), years AS (
    SELECT {SERIES}, unnest(range(min(year), max(year) + 1))::INT AS year FROM points GROUP BY {SERIES}
), framed AS (
    SELECT {OBSERVATION}, value IS NULL AS is_imputed,
           max(if(value IS NULL, NULL, struct_pack(year, value))) OVER (PARTITION BY {SERIES} ORDER BY year) AS a,
           min(if(value IS NULL, NULL, struct_pack(year, value))) OVER (PARTITION BY {SERIES} ORDER BY year DESC) AS b
    FROM years LEFT JOIN points USING ({OBSERVATION})
)
SELECT {OBSERVATION},
       if(is_imputed, a.value + (b.value - a.value) * (year - a.year) / (b.year - a.year), a.value) AS value,
       is_imputed, if(is_imputed, a.year, NULL) AS from_year, if(is_imputed, b.year, NULL) AS to_year
FROM framed
"""

COUNTRY_COMPARISON = f"""
SELECT *, {DISTANCES}
FROM (
    SELECT {METRIC}, year, country_code, value, count(*) OVER w AS country_count,
           dense_rank() OVER (w ORDER BY value DESC) AS rank, avg(value) OVER w AS mean, median(value) OVER w AS median
    FROM ({VALUES}) WINDOW w AS (PARTITION BY {METRIC}, year)
)
"""

PEER_BENCHMARK = f"""
WITH placed AS (
    SELECT v.*, region_name, income_level_name FROM ({VALUES}) v JOIN ({ACTIVE_COUNTRIES}) USING (country_code)
    WHERE {clean("region_name")} != '' AND {clean("income_level_name")} != ''
), beside AS (
    SELECT own.*, if(peer.country_code = own.country_code, NULL, peer.value) AS peer_value
    FROM (FROM placed QUALIFY year = max(year) OVER (PARTITION BY {SERIES})) own
    JOIN placed peer USING ({METRIC}, year, region_name, income_level_name)
)
SELECT {SERIES}, region_name, income_level_name, year, value, count(peer_value) AS peer_count,
       avg(peer_value) AS peer_mean, avg(50 * ((peer_value < value)::INT + (peer_value <= value)::INT)) AS percentile
FROM beside GROUP BY ALL
"""

_GROUP_MEMBERS = (
    "SELECT group_key, unnest(countries) AS country_code FROM country_groups"
)

GROUP_RANKINGS = f"""
WITH facts AS (
    SELECT group_key, {OBSERVATION}, value,
           count(DISTINCT country_code) OVER (PARTITION BY group_key, {METRIC}) AS member_count
    FROM ({ACTIVE_FACTS}) JOIN ({_GROUP_MEMBERS}) USING (country_code)
    QUALIFY member_count = count(value) OVER (PARTITION BY group_key, {METRIC}, year)
)
SELECT *, dense_rank() OVER (w ORDER BY value DESC) AS rank, avg(value) OVER w AS mean, median(value) OVER w AS median
FROM (FROM facts QUALIFY year = max(year) OVER (PARTITION BY group_key, {METRIC}))
WINDOW w AS (PARTITION BY group_key, {METRIC})
"""

DASHBOARD_ROLLUP = f"""
WITH weights AS (
    SELECT country_code, year, value AS weight FROM ({_registered_facts_sql("alias = 'residents'")}) WHERE value > 0
), facts AS (
    SELECT {METRIC}, year, value, weight,
           if({clean("region_name")} = '', 'Unknown', region_name) AS region_name,
           if({clean("income_level_name")} = '', 'Unknown', income_level_name) AS income_level_name
    FROM ({ACTIVE_FACTS}) LEFT JOIN ({ACTIVE_COUNTRIES}) USING (country_code)
    LEFT JOIN weights USING (country_code, year)
)
SELECT {METRIC}, year,
       ['region_income', 'region', 'income', 'all'][1 + grouping(region_name, income_level_name)] AS level,
       region_name, income_level_name, count(*) AS fact_count, count(value) AS value_count, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value,
       sum(value * weight) / sum(weight) FILTER (value IS NOT NULL) AS weighted_mean
FROM facts GROUP BY {METRIC}, year, CUBE (region_name, income_level_name)
"""

_LATEST_RUN_IDS = "SELECT list(run_id ORDER BY loaded_at DESC, run_id DESC) FROM etl_run WHERE status = 'loaded'"

RUN_REVISIONS = f"""
SELECT {OBSERVATION}, ({_LATEST_RUN_IDS})[2] AS old_run_id, ({_LATEST_RUN_IDS})[1] AS new_run_id,
       CASE WHEN o.run_id IS NULL THEN 'added' WHEN n.run_id IS NULL THEN 'removed' WHEN o.value IS NULL THEN 'filled'
            WHEN n.value IS NULL THEN 'withdrawn' ELSE 'revised' END AS change,
       o.value AS old_value, n.value AS new_value,
       100 * (n.value - o.value) / abs(nullif(o.value, 0)) AS percent_revision
FROM (FROM fact_observation WHERE run_id = ({_LATEST_RUN_IDS})[2]) o FULL JOIN ({ACTIVE_FACTS}) n USING ({OBSERVATION})
WHERE len(({_LATEST_RUN_IDS})) > 1 AND (o.run_id IS NULL OR n.run_id IS NULL OR o.value IS DISTINCT FROM n.value)
"""

VALUE_HISTORY = f"""
WITH marked AS (
    SELECT {OBSERVATION}, value, run_id, r.loaded_at,
           row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w AS is_start
    FROM fact_observation JOIN etl_run r USING (run_id) WHERE status = 'loaded'
    WINDOW w AS (PARTITION BY {OBSERVATION} ORDER BY r.loaded_at, run_id)
), versions AS (
    SELECT {OBSERVATION}, version, value, first(run_id ORDER BY loaded_at, run_id) AS first_run_id,
           last(run_id ORDER BY loaded_at, run_id) AS last_run_id, count(*)::INT AS run_count,
           min(loaded_at) AS valid_from
    FROM (
        SELECT *, sum(is_start::INT) OVER (PARTITION BY {OBSERVATION} ORDER BY loaded_at, run_id)::INT AS version
        FROM marked
    )
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY {OBSERVATION} ORDER BY version) AS valid_to FROM versions
"""

_TARGET_FACTS = _registered_facts_sql("enabled AND role = 'target'")
_OTHER_FACTS = (
    f"SELECT * FROM ({ACTIVE_FACTS}) ANTI JOIN ({_TARGET_FACTS}) USING ({METRIC})"
)

TARGET_PAIRS = f"""
SELECT {OBSERVATION}, target_value, value
FROM ({_OTHER_FACTS})
JOIN (SELECT country_code, year, value AS target_value FROM ({_TARGET_FACTS})) USING (country_code, year)
WHERE value IS NOT NULL AND target_value IS NOT NULL
"""

_CORRELATION_STATUS = """
CASE WHEN coalesce(n, 0) < 3 THEN 'too_few' WHEN r IS NULL THEN 'zero_variance' ELSE 'ok' END AS status,
if(status = 'ok', r, NULL) AS coefficient, coalesce(n, 0) AS sample_size
"""


def mean_rank(column: str, partition_by: str) -> str:
    """Build an expression that ranks ``column`` within each partition, assigning ties their average rank."""
    return f"""
    rank() OVER (PARTITION BY {partition_by} ORDER BY {column}) + (count(*) OVER (PARTITION BY {partition_by}, {column}) - 1) / 2
    """


TARGET_SPEARMAN = f"""
WITH ranked AS (
    SELECT {METRIC}, {mean_rank("target_value", METRIC)} AS x, {mean_rank("value", METRIC)} AS y FROM ({TARGET_PAIRS})
), metrics AS (
    SELECT {METRIC}, list(country_code || year) AS keys,
           (SELECT list(country_code || year) FROM ({_TARGET_FACTS})) AS target_keys
    FROM ({_OTHER_FACTS}) GROUP BY {METRIC}
)
SELECT {METRIC}, {_CORRELATION_STATUS},
       list_unique(list_concat(keys, target_keys))::BIGINT - sample_size AS dropped_pairs
FROM metrics LEFT JOIN (SELECT {METRIC}, count(*) AS n, {correlation("x", "y")} AS r FROM ranked GROUP BY ALL)
USING ({METRIC})
"""

_STUDY_COEFFICIENT = f"CASE WHEN count(*) >= 20 THEN {correlation('target_value', 'value')} END AS coefficient"

TARGET_CORRELATION_BY_YEAR = f"""
WITH yearly AS (SELECT {METRIC}, year, count(*) AS sample_size, {_STUDY_COEFFICIENT} FROM ({TARGET_PAIRS}) GROUP BY ALL)
SELECT * FROM yearly
LEFT JOIN (SELECT {METRIC}, year + 1 AS year, coefficient AS previous_coefficient FROM yearly) USING ({METRIC}, year)
"""

TARGET_CORRELATION_BY_GROUP = f"""
WITH members (group_kind, group_name, country_code) AS (
    SELECT 'region', region_name, country_code FROM ({ACTIVE_COUNTRIES}) WHERE {clean("region_name")} != ''
    UNION ALL
    SELECT 'income_level', income_level_name, country_code FROM ({ACTIVE_COUNTRIES})
    WHERE {clean("income_level_name")} != ''
    UNION ALL
    SELECT 'custom', * FROM ({_GROUP_MEMBERS})
)
SELECT group_kind, group_name, {METRIC}, count(*) AS sample_size, count(DISTINCT country_code) AS country_count,
       {_STUDY_COEFFICIENT}
FROM ({TARGET_PAIRS}) JOIN members USING (country_code) GROUP BY ALL
"""

_METRIC_FACTS = f"SELECT struct_pack({METRIC}) AS metric, country_code, year, value FROM ({ACTIVE_FACTS})"

_PAIRED_VALUES = f"""
WITH facts AS (FROM ({_METRIC_FACTS}) WHERE value IS NOT NULL)
SELECT a.metric AS x, b.metric AS y, country_code, year, a.value AS x_value, b.value AS y_value
FROM facts a JOIN facts b USING (country_code, year) WHERE a.metric < b.metric
"""

PEARSON_MATRIX = f"""
WITH metrics AS (SELECT metric, list(country_code || year) AS keys FROM ({_METRIC_FACTS}) GROUP BY ALL), listed AS (
    SELECT a.metric AS x, b.metric AS y, list_unique(a.keys || b.keys)::BIGINT AS key_count
    FROM metrics a JOIN metrics b ON a.metric < b.metric
), measured AS (
    SELECT x, y, count(*) AS n, {correlation("x_value", "y_value")} AS r,
           count(DISTINCT country_code) AS countries, count(DISTINCT year) AS years
    FROM ({_PAIRED_VALUES}) GROUP BY ALL
)
SELECT {_prefixed_metric_columns("x")}, {_prefixed_metric_columns("y")}, {_CORRELATION_STATUS}, key_count - sample_size AS dropped_pairs,
       coalesce(countries, 0) AS country_count, coalesce(years, 0)::INT AS year_count
FROM listed LEFT JOIN measured USING (x, y)
"""

EXACT_SPEARMAN_MATRIX = f"""
SELECT {_prefixed_metric_columns("x")}, {_prefixed_metric_columns("y")}, count(*) AS sample_size, {correlation("x_rank", "y_rank")} AS coefficient
FROM (
    SELECT x, y, {mean_rank("x_value", "x, y")} AS x_rank, {mean_rank("y_value", "x, y")} AS y_rank
    FROM ({_PAIRED_VALUES})
)
GROUP BY x, y HAVING count(*) >= 20
"""

METRIC_FAMILIES = f"""
WITH RECURSIVE metrics AS (
    SELECT {METRIC}, row_number() OVER (ORDER BY count(value) DESC, {METRIC}) AS no
    FROM ({ACTIVE_FACTS}) GROUP BY {METRIC}
), strong AS (
    SELECT a.no AS a, b.no AS b FROM ({PEARSON_MATRIX})
    JOIN metrics a ON (a.source_id, a.indicator_code, a.dimensions_json)
                    = (x_source_id, x_indicator_code, x_dimensions_json)
    JOIN metrics b ON (b.source_id, b.indicator_code, b.dimensions_json)
                    = (y_source_id, y_indicator_code, y_dimensions_json)
    WHERE sample_size >= 20 AND country_count >= 10 AND round(abs(coefficient), 6) >= 0.95
), links AS (SELECT unnest([a, b]) AS one, unnest([b, a]) AS other FROM strong), reach (no, reached) AS (
    SELECT no, no FROM metrics UNION SELECT no, other FROM reach JOIN links ON one = reached
)
SELECT m.* EXCLUDE (no), (SELECT count(*) FROM links WHERE one = m.no)::INT AS link_count, family_size,
       {_prefixed_metric_columns("family")}
FROM metrics m
JOIN (SELECT no, count(*)::INT AS family_size, min(reached) AS best FROM reach GROUP BY no) sizes ON sizes.no = m.no
JOIN metrics family ON family.no = best
"""

EXACT_RUN_PROFILE = f"""
SELECT ['run_source', 'run', 'source', 'all'][1 + grouping(run_id, source_id)] AS level, run_id, source_id,
       count(*) AS row_count, count(DISTINCT country_code) AS country_count, count(DISTINCT ({SERIES})) AS series_count,
       count(DISTINCT (country_code, year)) AS country_year_count
FROM fact_observation GROUP BY CUBE (run_id, source_id) HAVING count(*) > 0
"""
