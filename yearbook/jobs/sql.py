"""DuckDB SQL for the expected output of the end-to-end jobs when they start from empty stores."""

from yearbook.operators.ingest import sql as ingest
from yearbook.operators.marts.sql import LONG_MART
from yearbook.operators.sql import ACTIVE_FACTS, OBSERVATION, REGISTRY, SERIES

_HAS_SAFE_ID = "regexp_full_match(run_id, '[A-Za-z0-9._-]+')"

RAW_ARTIFACTS = f"""
SELECT run_id,
       CASE endpoint WHEN 'countries' THEN 'countries' WHEN 'concepts' THEN 'source_' || source_id || '_concepts'
                     WHEN 'indicators' THEN 'indicators_source_' || source_id
                     ELSE 'observations_source_' || source_id END AS dataset,
       make_timestamp(epoch_us(started_at))::DATE AS load_date, started_at AS fetched_at,
       count(DISTINCT request_id) AS request_count, count(record_no) AS record_count
FROM ({ingest.ACCEPTED_PAGES}) JOIN ingest_scopes USING (run_id)
LEFT JOIN (SELECT page_id, record_no FROM ({ingest.RECORDS})) USING (page_id)
WHERE endpoint != 'variables' AND {_HAS_SAFE_ID} GROUP BY ALL
"""

GATE_SUMMARY = f"""
SELECT run_id, count_if(status = 'passed')::INT AS passed, count_if(status = 'warning')::INT AS warnings,
       count_if(status = 'failed')::INT AS failed,
       coalesce(list(name ORDER BY name) FILTER (status = 'failed'), []) AS failed_rules,
       coalesce(list(name ORDER BY name) FILTER (status = 'warning'), []) AS warning_rules, failed > 0 AS blocked
FROM (({ingest.COUNTRY_CHECKS}) UNION ALL ({ingest.INDICATOR_CHECKS}) UNION ALL ({ingest.OBSERVATION_CHECKS}))
GROUP BY run_id
"""

RUN_OUTCOMES = f"""
SELECT run_id, started_at AS loaded_at, CASE
    WHEN NOT {_HAS_SAFE_ID} OR start_year > end_year OR start_year < 1960 OR end_year > 2100 OR len(codes) = 0
      OR len(codes) > list_unique(list_filter(codes, lambda c: regexp_full_match(c, '[A-Z][A-Z][A-Z]+')))
      OR run_id NOT IN (SELECT run_id FROM ({ingest.INDICATOR_SELECTORS}) GROUP BY ALL HAVING bool_and(status = 'ok'))
    THEN 'invalid_scope'
    WHEN run_id IN (SELECT run_id FROM ({ingest.REQUEST_AUDIT}) WHERE status != 'complete') THEN 'fetch_failed'
    WHEN run_id IN (
        SELECT run_id FROM ({ingest.UNAVAILABLE_SCOPE})
        UNION SELECT run_id FROM ({ingest.DIMENSION_SLICES}) WHERE status != 'ok'
        UNION SELECT run_id FROM ({ingest.SELECTED_INDICATORS})
              ANTI JOIN (FROM ({ingest.SOURCE_CONCEPTS}) WHERE status = 'ok') USING (run_id, source_id)
    ) THEN 'unavailable'
    WHEN run_id IN (SELECT run_id FROM ({GATE_SUMMARY}) WHERE blocked) THEN 'quality_failed'
    ELSE 'published' END AS outcome
FROM ({ingest.SCOPES})
"""

# Union of all star table rows, each tagged with the row count column it contributes to.
_INPUT_ROWS = f"""
SELECT run_id, loaded_at, 'countries' AS kind FROM dim_country
UNION ALL BY NAME SELECT run_id, loaded_at, 'indicators' AS kind FROM dim_indicator
UNION ALL BY NAME SELECT run_id, loaded_at, 'observations' AS kind, {SERIES}, value FROM fact_observation
"""
_INGESTED_ROWS = f"""
SELECT run_id, 'countries' AS kind FROM ({ingest.SILVER_COUNTRIES})
UNION ALL BY NAME SELECT run_id, 'indicators' AS kind FROM ({ingest.SILVER_INDICATORS})
UNION ALL BY NAME SELECT run_id, 'observations' AS kind, {SERIES} FROM ({ingest.SILVER_OBSERVATIONS})
"""
_ROW_COUNTS = ", ".join(
    f"count(*) FILTER (kind = '{kind}') AS {kind}"
    for kind in ("countries", "indicators", "observations")
)

INGESTED_RUNS = f"""
SELECT o.*, {_ROW_COUNTS}
FROM ({RUN_OUTCOMES}) o LEFT JOIN ({_INGESTED_ROWS}) r ON r.run_id = o.run_id AND outcome = 'published' GROUP BY ALL
"""

LOADED_LEDGER = f"""
SELECT run_id, max(loaded_at) AS loaded_at, {_ROW_COUNTS}, observations - count(value) AS missing_values,
       'loaded' AS status, row_number() OVER (ORDER BY max(loaded_at) DESC, run_id DESC) = 1 AS is_active
FROM ({_INPUT_ROWS}) GROUP BY run_id
"""

REFRESHED_LEDGER = f"""
WITH published AS (FROM ({RUN_OUTCOMES}) WHERE outcome = 'published'), ledger AS (
    SELECT *, status = 'loaded' AND row_number() OVER (PARTITION BY status ORDER BY loaded_at DESC, run_id DESC) = 1
              AS is_active
    FROM (
        SELECT run_id, loaded_at, status, false AS is_new FROM etl_run ANTI JOIN published USING (run_id)
        UNION ALL SELECT run_id, loaded_at, 'loaded', true FROM published
    )
), stored AS (
    SELECT * EXCLUDE (loaded_at), false AS is_new FROM ({_INPUT_ROWS})
    UNION ALL BY NAME SELECT *, true AS is_new FROM ({_INGESTED_ROWS})
)
SELECT run_id, loaded_at, status, is_new, {_ROW_COUNTS}, is_active,
       count(DISTINCT ({SERIES})) FILTER (is_active AND kind = 'observations') AS snapshot_rows
FROM ledger LEFT JOIN stored USING (run_id, is_new) GROUP BY ALL
"""

MERGED_PANEL = f"""
WITH changes AS (
    SELECT * FROM ({ingest.SILVER_OBSERVATIONS})
    WHERE run_id IN (SELECT run_id FROM ({RUN_OUTCOMES}) WHERE outcome = 'published')
    QUALIFY row_number() OVER (PARTITION BY {OBSERVATION} ORDER BY loaded_at DESC, run_id DESC) = 1
)
SELECT {OBSERVATION}, if(c.run_id IS NULL, p.value, c.value) AS value, coalesce(c.run_id, p.run_id) AS run_id,
       CASE WHEN c.run_id IS NULL THEN 'kept' WHEN p.run_id IS NULL THEN 'inserted'
            WHEN c.value IS DISTINCT FROM p.value THEN 'updated' ELSE 'confirmed' END AS action,
       p.value AS previous_value
FROM ({ACTIVE_FACTS}) p FULL JOIN changes c USING ({OBSERVATION})
"""

EXPORT_MANIFEST = f"""
SELECT run_id, count(*) AS long_rows, count(DISTINCT country_code) * (max(year) - min(year) + 1) AS wide_rows,
       count(DISTINCT (metric_key, dimension_signature)) AS catalog_rows, count(DISTINCT country_code) AS countries,
       min(year) AS start_year, max(year) AS end_year, count(DISTINCT metric_key) AS source_indicator_pairs,
       count(DISTINCT wide_column) AS wide_metric_columns, true AS complete_grid,
       count(*) - count(value) AS missing_values, count(value) AS value_rows,
       missing_values / long_rows AS missing_ratio,
       (SELECT count(*) FROM mart_settings WHERE kind = 'column_alias') AS configured_column_aliases,
       (SELECT count(*) FROM country_labels) AS configured_country_labels,
       (SELECT coalesce(list(name ORDER BY line_no), []) FROM mart_settings WHERE kind = 'derived_metric')
           AS derived_metrics
FROM ({LONG_MART}) GROUP BY run_id
"""

EXPIRED_RUNS = """
WITH stored AS (
    SELECT run_id, max(loaded_at) AS newest_row, count(*) FILTER (kind = 'country') AS country_rows,
           count(*) FILTER (kind = 'indicator') AS indicator_rows, count(*) FILTER (kind = 'fact') AS fact_rows
    FROM (SELECT run_id, loaded_at, 'country' AS kind FROM dim_country
          UNION ALL SELECT run_id, loaded_at, 'indicator' FROM dim_indicator
          UNION ALL SELECT run_id, loaded_at, 'fact' FROM fact_observation)
    GROUP BY run_id
), runs AS (
    SELECT *, coalesce(loaded_at, newest_row) AS run_time,
           count(*) FILTER (status = 'loaded') OVER (
               ORDER BY coalesce(loaded_at, newest_row), run_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
           ) AS later_loads
    FROM etl_run FULL JOIN stored USING (run_id)
)
SELECT run_id, status, run_time, if(later_loads < 2, 'kept', 'expired') AS action,
       coalesce(fact_rows, 0) AS observations_before, (later_loads < 2 AND status IS NOT NULL)::BIGINT AS ledger_rows,
       if(later_loads < 2, coalesce(country_rows, 0), 0) AS countries,
       if(later_loads < 2, coalesce(indicator_rows, 0), 0) AS indicators,
       if(later_loads < 2, coalesce(fact_rows, 0), 0) AS observations,
       later_loads = 0 AND status IS NOT DISTINCT FROM 'loaded' AS is_active
FROM runs
"""

MAINTAINED_SERIES_SUMMARY = f"""
SELECT run_id, {SERIES}, count(*) AS row_count, min(year) AS first_year, max(year) AS last_year,
       min(if(i.run_id IS NULL, f.indicator_alias, r.alias)) AS indicator_alias
FROM fact_observation f LEFT JOIN dim_indicator i USING (run_id, source_id, indicator_code)
LEFT JOIN ({REGISTRY}) r USING (source_id, indicator_code)
WHERE run_id IN (SELECT run_id FROM ({EXPIRED_RUNS}) WHERE action = 'kept') GROUP BY ALL
"""
