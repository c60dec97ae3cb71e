"""Key columns and constants for the country x indicator x year panel."""

INDICATOR_KEY = ["source_id", "indicator_code"]
METRIC = [*INDICATOR_KEY, "dimensions_json"]
SERIES = [*METRIC, "country_code"]
OBSERVATION = [*SERIES, "year"]
COUNTRY_YEAR = ["country_code", "year"]

# Used when a registry entry or selector doesn't specify a source.
DEFAULT_SOURCE_ID = 2

# The dimensions_json value of an indicator with no extra dimensions.
EMPTY_DIMENSIONS_JSON = "{}"

# Supported year range for a run. It caps a series at 141 facts, so a single series can safely be
# processed in one task, unlike groups that span countries.
FIRST_YEAR = 1960
LAST_YEAR = 2100
