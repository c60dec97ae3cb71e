"""SQL fragments shared by the ``sql`` modules, which define the DuckDB reference queries.

The reference queries favour clarity over scalability. They are only used in tests, to verify job
output, and deliberately share no code with the operators.
"""

METRIC = "source_id, indicator_code, dimensions_json"
SERIES = f"{METRIC}, country_code"
OBSERVATION = f"{SERIES}, year"

ACTIVE_RUN = "SELECT run_id FROM etl_run WHERE status = 'loaded' ORDER BY loaded_at DESC, run_id DESC LIMIT 1"
ACTIVE_FACTS = f"SELECT * FROM fact_observation WHERE run_id = ({ACTIVE_RUN})"
ACTIVE_COUNTRIES = f"SELECT * FROM dim_country WHERE run_id = ({ACTIVE_RUN})"
ACTIVE_INDICATORS = f"SELECT * FROM dim_indicator WHERE run_id = ({ACTIVE_RUN})"

REGISTRY = "SELECT * REPLACE (coalesce(source_id, 2) AS source_id), code AS indicator_code FROM indicator_registry"


def trim(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return rf"regexp_replace({expr}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')"


def clean(expr: str) -> str:
    """Return SQL that trims a string and replaces null with an empty string."""
    return f"coalesce({trim(expr)}, '')"


def slugify(expr: str, separator: str) -> str:
    """Return SQL that lowercases a string and joins its ASCII alphanumeric tokens with ``separator``."""
    return f"array_to_string(regexp_extract_all(lower({expr}), '[a-z0-9]+'), '{separator}')"


def correlation(x: str, y: str) -> str:
    """Return a SQL aggregate for the Pearson correlation, which is null if either column is constant.

    Both columns must be null in the same rows.
    """
    return f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN least(greatest(corr({x}, {y}), -1), 1) END"
