"""DuckDB SQL equivalent of the warehouse audit."""


def _count_run_rows(from_clause: str) -> str:
    return f"(SELECT count(*) FROM {from_clause} WHERE t.run_id = r.run_id)"


WAREHOUSE_AUDIT = f"""
WITH runs AS (
    SELECT run_id FROM etl_run UNION SELECT run_id FROM dim_country
    UNION SELECT run_id FROM dim_indicator UNION SELECT run_id FROM fact_observation
), counted AS (
    SELECT run_id, status, {_count_run_rows("dim_country t")} AS countries, {_count_run_rows("dim_indicator t")} AS indicators,
           {_count_run_rows("fact_observation t")} AS observations,
           {_count_run_rows("fact_observation t ANTI JOIN dim_country USING (run_id, country_code)")} AS facts_without_country,
           {_count_run_rows("fact_observation t ANTI JOIN dim_indicator USING (run_id, source_id, indicator_code)")}
               AS facts_without_indicator
    FROM runs r LEFT JOIN etl_run USING (run_id)
)
SELECT *, CASE WHEN status IS NULL THEN 'unregistered' WHEN status != 'loaded' THEN 'not_loaded'
               WHEN observations = 0 THEN 'no_facts'
               WHEN facts_without_country > 0 OR facts_without_indicator > 0 THEN 'undescribed_facts'
               ELSE 'ok' END AS finding
FROM counted
"""
