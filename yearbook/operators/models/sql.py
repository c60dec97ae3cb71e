"""DuckDB SQL for the model inputs: the study panel and the country profiles."""

from yearbook.operators.sql import ACTIVE_FACTS, REGISTRY

_STUDY_INDICATORS = (
    f"SELECT * FROM ({REGISTRY}) WHERE enabled AND role IN ('target', 'feature')"
)

STUDY_VALUES = f"""
SELECT country_code, alias, role, year, value
FROM ({ACTIVE_FACTS}) JOIN ({_STUDY_INDICATORS}) USING (source_id, indicator_code)
WHERE dimensions_json = '{{}}' AND value IS NOT NULL
"""

COUNTRY_PROFILES = f"""
WITH latest AS (
    SELECT *, CASE WHEN role = 'target' THEN ln(value) ELSE value END AS measured
    FROM ({STUDY_VALUES}) WHERE role = 'feature' OR value > 0
    QUALIFY year = max(year) OVER (PARTITION BY country_code, alias)
)
SELECT country_code, alias, year AS observation_year, value,
       if(min(measured) OVER w = max(measured) OVER w, 0,
          (measured - avg(measured) OVER w) / stddev_pop(measured) OVER w) AS z_score,
       count(*) OVER (PARTITION BY country_code) = (SELECT count(*) FROM ({_STUDY_INDICATORS})) AS is_complete
FROM latest WINDOW w AS (PARTITION BY alias)
"""
