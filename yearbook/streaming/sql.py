"""DuckDB reference queries for each streaming job's expected output once all input has been processed."""

from yearbook.operators.ingest.sql import (
    ACCEPTED_PAGES,
    VALIDATED_PAGES,
    OBSERVATIONS_FROM_RECORDS,
    ACCEPTED_PAGE_RECORDS,
    REQUEST_AUDIT,
)
from yearbook.operators.sql import OBSERVATION, SERIES

LANDED_PAGES = f"""
SELECT page_id, run_id, endpoint, status, if(status = 'ok', 'raw', 'quarantine') AS destination,
       make_timestamp(epoch_us(fetched_at))::DATE AS load_date, strlen(body) AS body_bytes
FROM ({VALIDATED_PAGES})
"""

RUN_READINESS = f"""
SELECT run_id, count(*) AS request_count, count(*) FILTER (status = 'complete') AS complete_count,
       sum(missing_count)::BIGINT AS missing_page_count,
       coalesce(list(request_id ORDER BY request_id) FILTER (status != 'complete'), []) AS open_requests,
       complete_count = request_count AS is_ready, if(is_ready, max(latest), NULL) AS ready_at
FROM ({REQUEST_AUDIT})
LEFT JOIN (SELECT run_id, max(fetched_at) AS latest FROM ({ACCEPTED_PAGES}) GROUP BY ALL) USING (run_id)
GROUP BY run_id
"""

FETCH_HEALTH = f"""
SELECT source_id, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start, count(*) AS fetch_count,
       count(*) FILTER (status = 'ok') AS ok_count, count(*) FILTER (status = 'http_error') AS http_error_count,
       count(*) FILTER (status = 'api_error') AS api_error_count,
       count(*) FILTER (status NOT IN ('ok', 'http_error', 'api_error')) AS malformed_count,
       count(*) FILTER (http_status IS NULL OR http_status IN (408, 425, 429, 500, 502, 503, 504)) AS retryable_count,
       1 - ok_count / fetch_count AS failure_ratio
FROM ({VALIDATED_PAGES}) GROUP BY source_id, window_start
"""

PROVISIONAL_VALUES = f"""
WITH good_pages AS (FROM ({VALIDATED_PAGES}) WHERE status = 'ok'), records AS ({ACCEPTED_PAGE_RECORDS})
SELECT {OBSERVATION}, value, run_id, page_id, fetched_at
FROM ({OBSERVATIONS_FROM_RECORDS}) JOIN (SELECT page_id, fetched_at FROM good_pages) USING (page_id)
WHERE indicator_code != '' AND country_code != '' AND year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {OBSERVATION} ORDER BY fetched_at DESC, page_id DESC, record_no DESC) = 1
"""

LATEST_VALUES = f"""
SELECT run_id, {SERIES}, max(year) FILTER (value IS NOT NULL) AS observation_year,
       last(value ORDER BY year) FILTER (value IS NOT NULL) AS value,
       min(year) FILTER (value IS NOT NULL) AS first_available_year, count(*) AS row_count,
       count(value) AS non_null_count
FROM fact_observation GROUP BY ALL
"""
