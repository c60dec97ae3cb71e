"""DuckDB SQL equivalents of each ingestion step."""

from yearbook.operators.sql import OBSERVATION, REGISTRY, clean, trim, slugify


def _json_text(path: str, document: str = "record") -> str:
    return clean(f"json_extract_string({document}, '$.{path}')")


def _json_number(path: str, document: str = "record") -> str:
    numeric_text = rf"regexp_extract({_json_text(path, document)}, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')"
    return (
        f"list_filter([try_cast({numeric_text} AS DOUBLE)], lambda n: isfinite(n))[1]"
    )


def _json_integer(path: str, sql_type: str, document: str = "record") -> str:
    return f"try_cast(list_filter([{_json_number(path, document)}], lambda w: w = floor(w))[1] AS {sql_type})"


def _flatten_json_arrays(documents: str, path: str) -> str:
    return f"flatten(list_transform({documents}, lambda d: json_extract(d, '$.{path}[*]')))"


SCOPES = f"""
SELECT run_id, started_at, indicator_selectors, dimension_filters,
       list_filter(list_transform(country_codes, lambda c: upper({clean("c")})), lambda c: c != '') AS codes,
       coalesce(start_year, 2000) AS start_year, coalesce(end_year, 2024) AS end_year,
       coalesce(exclude_aggregates, true) AS exclude_aggregates
FROM ingest_scopes
"""

REQUESTED_COUNTRIES = (
    f"SELECT DISTINCT run_id, unnest(codes) AS country_code FROM ({SCOPES})"
)

VALIDATED_PAGES = f"""
WITH parsed AS (
    SELECT *, endpoint IN ('countries', 'indicators', 'observations') AS is_classic,
           CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM (SELECT DISTINCT * FROM api_pages)
), opened AS (
    SELECT *, if(is_classic, json_extract(doc, '$[0]'), doc) AS meta,
           list_filter(
               if(json_type(doc, '$.source') = 'ARRAY', json_extract(doc, '$.source[*]'), [doc -> '$.source']),
               lambda b: {_json_text("id", "b")} = source_id::VARCHAR
           ) AS blocks
    FROM parsed
), counted AS (
    SELECT *, {", ".join(f"{_json_integer(field, 'BIGINT', 'meta')} AS {field}" for field in ("page", "pages", "per_page", "total"))}
    FROM opened
)
SELECT *, CASE
    WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
    WHEN doc IS NULL THEN 'invalid_json'
    WHEN json_type(doc) = 'OBJECT'
         AND (is_classic OR json_exists(doc, '$.message') AND NOT json_exists(doc, '$.source')) THEN 'api_error'
    WHEN NOT is_classic AND len(blocks) = 0 THEN 'bad_envelope'
    WHEN is_classic AND (
        json_array_length(doc) = 2 AND json_type(meta) = 'OBJECT' AND json_type(doc, '$[1]') IN ('NULL', 'ARRAY')
        AND len(list_filter(json_extract(doc, '$[1][*]'), lambda r: json_type(r) IS DISTINCT FROM 'OBJECT')) = 0
    ) IS NOT TRUE THEN 'bad_envelope'
    WHEN (page >= 1 AND pages >= 0 AND per_page >= 1 AND total >= 0) IS NOT TRUE THEN 'bad_metadata'
    WHEN page != requested_page THEN 'wrong_page'
    ELSE 'ok' END AS status
FROM counted
"""

PAGE_AUDIT = f"""
SELECT page_id, run_id, request_id, endpoint, requested_page, status,
       if(status = 'ok', pages, NULL) AS pages, if(status = 'ok', total, NULL) AS total,
       CASE WHEN status != 'api_error' THEN NULL
            WHEN json_type(doc, '$.message') = 'VARCHAR' THEN doc ->> '$.message'
            ELSE nullif(array_to_string(list_transform(
                json_extract(doc, '$.message[*]'),
                lambda m: coalesce(nullif(m ->> '$.value', ''), nullif(m ->> '$.key', ''))
            ), '; '), '') END AS error_message
FROM ({VALIDATED_PAGES})
"""

ACCEPTED_PAGES = f"""
SELECT * FROM ({VALIDATED_PAGES}) WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY request_id, requested_page ORDER BY fetched_at DESC, page_id DESC) = 1
"""

REQUEST_AUDIT = f"""
WITH fetched AS (
    SELECT request_id, run_id, endpoint, count(*) AS fetch_count, count(*) FILTER (status != 'ok') AS failed_count
    FROM ({VALIDATED_PAGES}) GROUP BY ALL
), accepted AS (
    SELECT request_id, list(requested_page) AS numbers, count(DISTINCT pages) AS page_counts,
           max(pages) FILTER (requested_page = 1) AS expected_pages
    FROM ({ACCEPTED_PAGES}) GROUP BY ALL
), listed AS (
    SELECT *, list_sort([n + 1::BIGINT FOR n IN numbers IF n < expected_pages AND n + 1 NOT IN numbers]) AS starts,
           list_sort([n - 1::BIGINT FOR n IN numbers IF n BETWEEN 2 AND expected_pages AND n - 1 NOT IN numbers]) ends
    FROM fetched LEFT JOIN accepted USING (request_id)
)
SELECT request_id, run_id, endpoint, fetch_count, failed_count, coalesce(len(numbers), 0) AS accepted_count,
       expected_pages, coalesce(expected_pages - len([n FOR n IN numbers IF n <= expected_pages]), 0) AS missing_count,
       coalesce(starts, []) AS gap_starts, list_append(ends, expected_pages)[:len(gap_starts)] AS gap_ends,
       CASE WHEN expected_pages IS NULL THEN 'no_first_page' WHEN page_counts > 1 THEN 'page_count_changed'
            WHEN missing_count > 0 THEN 'missing_pages' ELSE 'complete' END AS status
FROM listed
"""

PAGE_GAPS = f"""
SELECT request_id, run_id, endpoint, source_id, subject, status, expected_pages,
       unnest(if(expected_pages IS NULL, [1], gap_starts)) AS first_page,
       unnest(if(expected_pages IS NULL, [1], gap_ends)) AS last_page
FROM ({REQUEST_AUDIT}) JOIN (SELECT DISTINCT request_id, source_id, subject FROM api_pages) USING (request_id)
"""

_REQUESTED_CONCEPTS = f"""
list_filter({_flatten_json_arrays("blocks", "concept")}, lambda c: {slugify(_json_text("id", "c"), "-")} = {slugify("subject", "-")})
"""

# Extracts one row per record. Requires a relation named good_pages.
ACCEPTED_PAGE_RECORDS = f"""
SELECT page_id, generate_subscripts(records, 1)::INT AS record_no, run_id, request_id, requested_page, endpoint,
       source_id, subject, fetched_at, unnest(records) AS record
FROM (
    SELECT *, list_filter(
        CASE endpoint WHEN 'series_data' THEN {_flatten_json_arrays("blocks", "data")}
                      WHEN 'concepts' THEN {_flatten_json_arrays("blocks", "concept")}
                      WHEN 'variables' THEN {_flatten_json_arrays(_REQUESTED_CONCEPTS, "variable")}
                      ELSE json_extract(doc, '$[1][*]') END,
        lambda r: json_type(r) = 'OBJECT'
    ) AS records
    FROM good_pages
)
"""

RECORDS = f"WITH good_pages AS ({ACCEPTED_PAGES}) {ACCEPTED_PAGE_RECORDS}"

PAGE_RECORDS = f"""
SELECT page_id, record_no, run_id, request_id, requested_page, endpoint, source_id,
       record ->> '$.id' AS record_id, record::VARCHAR AS record
FROM ({RECORDS})
"""

SOURCE_CONCEPTS = f"""
WITH names AS (
    SELECT DISTINCT run_id, source_id, {_json_text("id")} AS name, {slugify("name", "-")} AS key
    FROM ({RECORDS}) WHERE endpoint = 'concepts' AND name != ''
), sources AS (
    SELECT run_id, source_id, count(name) AS name_count, list_sort(list_distinct(list(key))) AS concept_keys,
           coalesce(list(name ORDER BY name) FILTER (key NOT IN ('country', 'series', 'time')), []) AS extra_concepts
    FROM (SELECT DISTINCT run_id, source_id FROM ({ACCEPTED_PAGES}) WHERE endpoint = 'concepts')
    LEFT JOIN names USING (run_id, source_id) GROUP BY ALL
)
SELECT run_id, source_id, concept_keys, extra_concepts,
       CASE WHEN name_count = 0 THEN 'no_concepts' WHEN name_count > len(concept_keys) THEN 'ambiguous_concept'
            WHEN NOT list_has_all(concept_keys, ['country', 'series', 'time']) THEN 'missing_concept'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN if(len(extra_concepts) > 0, 'advanced', 'classic') END AS strategy
FROM sources
"""

SOURCE_MEMBERS = f"""
SELECT run_id, source_id, {slugify("subject", "-")} AS concept_key, {_json_text("id")} AS member_id,
       last({_json_text("value")} ORDER BY request_id, requested_page, record_no) AS member_name
FROM ({RECORDS}) WHERE endpoint = 'variables' AND member_id != '' GROUP BY ALL
"""

INDICATOR_SELECTORS = f"""
WITH registry AS ({REGISTRY}), listed AS (
    SELECT run_id, generate_subscripts(texts, 1)::INT AS selector_no, {trim("unnest(texts)")} AS selector
    FROM (
        SELECT run_id, coalesce(indicator_selectors, (SELECT list(alias ORDER BY alias) FROM registry WHERE enabled))
        FROM ingest_scopes
    ) AS runs (run_id, texts)
), named AS (
    SELECT run_id, selector_no, selector, a.alias IS NULL AND NOT contains(selector, ':') AS is_bare,
           CASE WHEN a.alias IS NOT NULL THEN a.source_id WHEN is_bare THEN coalesce(sources[1], 2)
                ELSE nullif(try_cast(regexp_extract(selector, '^([0-9]+):', 1) AS BIGINT), 0) END AS source,
           coalesce(a.code, upper({trim("selector[instr(selector, ':') + 1:]")})) AS given_code,
           CASE WHEN source IS NULL OR NOT regexp_full_match(given_code, '[^;/: ]+') THEN 'invalid'
                WHEN is_bare AND len(sources) > 1 THEN 'ambiguous' END AS fault
    FROM listed LEFT JOIN registry a ON a.alias = lower(selector)
    LEFT JOIN (SELECT code, list(source_id) AS sources FROM registry GROUP BY code) c ON c.code = upper(selector)
    WHERE selector != ''
)
SELECT run_id, selector_no, selector, if(fault IS NULL, source, NULL) AS source_id,
       if(fault IS NULL, given_code, NULL) AS indicator_code,
       coalesce(fault, if(
           selector_no > min(selector_no) OVER (PARTITION BY run_id, fault, source, given_code), 'duplicate', 'ok'
       )) AS status
FROM named
"""

SELECTED_INDICATORS = f"SELECT run_id, source_id, indicator_code FROM ({INDICATOR_SELECTORS}) WHERE status = 'ok'"

DIMENSION_SLICES = f"""
WITH sources AS (SELECT DISTINCT run_id, source_id, true AS is_selected FROM ({SELECTED_INDICATORS})), extras AS (
    SELECT DISTINCT run_id, source_id, {slugify("concept", "-")} AS concept_key, true AS is_extra
    FROM (SELECT *, unnest(extra_concepts) AS concept FROM ({SOURCE_CONCEPTS})) JOIN sources USING (run_id, source_id)
), filters AS (
    SELECT run_id, f.source_id, {slugify("f.concept", "-")} AS concept_key, true AS is_filtered,
           last(list_filter(list_transform(f.members, lambda m: {clean("m")}), lambda m: m != '') ORDER BY no) AS asked
    FROM (SELECT run_id, unnest(dimension_filters) f, generate_subscripts(dimension_filters, 1) no FROM ingest_scopes)
    GROUP BY ALL
), offers AS (
    SELECT run_id, source_id, concept_key, list(member_id) AS offered FROM ({SOURCE_MEMBERS}) GROUP BY ALL
), choices AS (
    SELECT *, CASE WHEN asked IN (['all'], ['ALL']) THEN coalesce(offered, []) WHEN is_filtered THEN asked
                   WHEN concept_key = 'counterpart-area' AND list_contains(offered, 'WLD') THEN ['WLD']
                   WHEN len(offered) = 1 THEN offered END AS chosen
    FROM extras FULL JOIN filters USING (run_id, source_id, concept_key)
    LEFT JOIN sources USING (run_id, source_id) LEFT JOIN offers USING (run_id, source_id, concept_key)
)
SELECT run_id, source_id, concept_key, is_filtered IS TRUE AS has_filter,
       CASE WHEN is_filtered AND (len(asked) = 0 OR len(asked) > list_unique(asked)) THEN 'invalid_filter'
            WHEN is_selected IS NULL THEN 'unused_source' WHEN is_extra IS NULL THEN 'unknown_concept'
            WHEN NOT list_has_all(coalesce(offered, []), chosen) THEN 'unknown_member'
            WHEN chosen IS NULL THEN 'filter_required' ELSE 'ok' END AS status,
       if(status = 'ok', list_sort(chosen), NULL) AS members
FROM choices
"""

NORMALIZED_COUNTRIES = f"""
SELECT page_id, record_no, run_id, upper({_json_text("id")}) AS country_code, upper({_json_text("iso2Code")}) AS iso2_code,
       {_json_text("name")} AS country_name, {_json_text("region.id")} AS region_code, {_json_text("region.value")} AS region_name,
       {_json_text("adminregion.id")} AS admin_region_code, {_json_text("adminregion.value")} AS admin_region_name,
       {_json_text("incomeLevel.id")} AS income_level_code, {_json_text("incomeLevel.value")} AS income_level_name,
       {_json_text("lendingType.id")} AS lending_type_code, {_json_text("lendingType.value")} AS lending_type_name,
       {_json_text("capitalCity")} AS capital_city, {_json_number("longitude")} AS longitude, {_json_number("latitude")} AS latitude,
       upper(region_code) = 'NA' OR lower(region_name) IN ('aggregate', 'aggregates') AS is_aggregate
FROM ({RECORDS}) WHERE endpoint = 'countries'
"""

UNAVAILABLE_SCOPE = f"""
WITH requested AS ({REQUESTED_COUNTRIES}), selected AS ({SELECTED_INDICATORS}), countries AS ({NORMALIZED_COUNTRIES})
SELECT run_id, 'country' AS kind, country_code AS code, 'unknown' AS reason
FROM requested ANTI JOIN countries USING (run_id, country_code)
UNION
SELECT run_id, 'country', country_code, 'aggregate'
FROM requested JOIN countries USING (run_id, country_code) JOIN ({SCOPES}) USING (run_id)
WHERE is_aggregate AND exclude_aggregates
UNION
SELECT run_id, 'source_country', source_id || ':' || country_code, 'not_in_source'
FROM (SELECT * FROM requested JOIN selected USING (run_id)) ANTI JOIN (
    SELECT *, upper(member_id) AS country_code FROM ({SOURCE_MEMBERS}) WHERE concept_key = 'country'
) USING (run_id, source_id, country_code)
UNION
SELECT run_id, 'indicator', source_id || ':' || indicator_code, 'not_in_source'
FROM selected ANTI JOIN (
    SELECT *, upper({_json_text("id")}) AS indicator_code FROM ({RECORDS}) WHERE endpoint = 'indicators'
) USING (run_id, source_id, indicator_code)
"""

_TOPICS = ", ".join(
    f"""array_to_string(list_filter(
        list_transform(json_extract(record, '$.topics[*]'), lambda t: {_json_text(field, "t")}), lambda t: t != ''
    ), '|') AS {alias}"""
    for field, alias in (("id", "topic_ids"), ("value", "topic_names"))
)

NORMALIZED_INDICATORS = f"""
SELECT page_id, record_no, run_id, {_json_integer("source.id", "BIGINT")} AS source_id,
       {_json_text("source.value")} AS source_name, upper({_json_text("id")}) AS indicator_code,
       if((record ->> '$.name') != '', {_json_text("name")}, {_json_text("value")}) AS indicator_name,
       nullif({_json_text("unit")}, '') AS source_unit, {_json_text("sourceNote")} AS source_note,
       {_json_text("sourceOrganization")} AS source_organization, {_TOPICS}
FROM ({RECORDS}) WHERE endpoint = 'indicators'
"""

# The next two queries parse classic and multidimensional observations. Both require a relation named records.
_CLASSIC_ROWS = f"""
SELECT page_id, record_no, run_id, source_id, upper({_json_text("indicator.id")}) AS indicator_code,
       {_json_text("indicator.value")} AS indicator_name, upper({_json_text("countryiso3code")}) AS country_code,
       {_json_text("country.value")} AS country_name, {_json_integer("date", "INT")} AS year, {_json_number("value")} AS value,
       nullif({_json_text("unit")}, '') AS source_unit, {_json_text("obs_status")} AS observation_status,
       {_json_integer("decimal", "INT")} AS decimal_scale, {_json_number("value")} IS NULL AS is_missing
FROM records WHERE endpoint = 'observations'
"""

_YEAR = "try_cast(regexp_replace(regexp_extract({0}, '(?i)^(YR[0-9]+|[0-9]{{4}})$'), '(?i)YR', '') AS INT)"

_MULTIDIMENSIONAL_ROWS = f"""
WITH entries AS (
    SELECT page_id, record_no, no, {_json_text("concept", "entry")} AS concept, {slugify("concept", "-")} AS key,
           struct_pack(id := {_json_text("id", "entry")}, value := {_json_text("value", "entry")}) AS member
    FROM (
        SELECT page_id, record_no, unnest(listed) AS entry, generate_subscripts(listed, 1) AS no
        FROM (SELECT *, json_extract(record, '$.variable[*]') AS listed FROM records WHERE endpoint = 'series_data')
    )
    WHERE json_type(entry) = 'OBJECT'
    QUALIFY no = max(no) OVER (PARTITION BY page_id, record_no, concept)
), lifted AS (
    SELECT page_id, record_no, arg_max(member, no) FILTER (key = 'series') AS series,
           arg_max(member, no) FILTER (key = 'country') AS country, arg_max(member, no) FILTER (key = 'time') AS period,
           list(to_json(concept) || ':' || to_json(member) ORDER BY concept)
               FILTER (key NOT IN ('country', 'series', 'time')) AS extras
    FROM entries GROUP BY ALL
)
SELECT page_id, record_no, run_id, source_id, upper(coalesce(series.id, '')) AS indicator_code,
       coalesce(series.value, '') AS indicator_name, upper(coalesce(country.id, '')) AS country_code,
       coalesce(country.value, '') AS country_name,
       coalesce({_YEAR.format("period.value")}, {_YEAR.format("period.id")}) AS year, {_json_number("value")} AS value,
       concat('{{', array_to_string(extras, ','), '}}') AS dimensions_json,
       coalesce(len(extras), 0)::INT AS dimension_count, {_json_number("value")} IS NULL AS is_missing
FROM records LEFT JOIN lifted USING (page_id, record_no) WHERE endpoint = 'series_data'
"""

OBSERVATIONS_FROM_RECORDS = f"""
SELECT *, '{{}}' AS dimensions_json, 0 AS dimension_count FROM ({_CLASSIC_ROWS})
UNION ALL BY NAME
SELECT *, '' AS observation_status FROM ({_MULTIDIMENSIONAL_ROWS})
"""

CLASSIC_OBSERVATIONS = f"WITH records AS ({RECORDS}) SELECT * FROM ({_CLASSIC_ROWS})"
MULTIDIMENSIONAL_OBSERVATIONS = (
    f"WITH records AS ({RECORDS}) SELECT * FROM ({_MULTIDIMENSIONAL_ROWS})"
)
OBSERVATIONS = (
    f"WITH records AS ({RECORDS}) SELECT * FROM ({OBSERVATIONS_FROM_RECORDS})"
)

SCOPE_CHECK_RESULTS = f"""
WITH observations AS ({OBSERVATIONS}), foreign_slices AS (
    SELECT DISTINCT page_id, record_no, true AS is_foreign
    FROM (
        SELECT page_id, record_no, run_id, source_id, {slugify("d.key", "-")} AS concept_key, d.value ->> '$.id' AS member
        FROM (SELECT *, unnest(map_entries(dimensions_json::JSON::MAP(VARCHAR, JSON))) AS d FROM observations)
    ) ANTI JOIN (SELECT *, unnest(members) AS member FROM ({DIMENSION_SLICES}))
    USING (run_id, source_id, concept_key, member)
)
SELECT page_id, record_no, run_id, {OBSERVATION}, value,
       CASE WHEN is_selected IS NULL THEN 'other_indicator'
            WHEN NOT list_contains(codes, country_code) THEN 'other_country'
            WHEN year IS NULL OR year < start_year OR year > end_year THEN 'other_year'
            WHEN is_foreign THEN 'other_slice' ELSE 'kept' END AS verdict
FROM observations JOIN ({SCOPES}) USING (run_id) LEFT JOIN foreign_slices USING (page_id, record_no)
LEFT JOIN (SELECT *, true AS is_selected FROM ({SELECTED_INDICATORS})) USING (run_id, source_id, indicator_code)
"""

SILVER_COUNTRIES = f"""
SELECT c.* EXCLUDE (page_id, record_no), started_at AS loaded_at
FROM ({NORMALIZED_COUNTRIES}) c JOIN ({SCOPES}) USING (run_id) WHERE NOT is_aggregate OR NOT exclude_aggregates
"""

_FIRST_TOPIC = (
    f"list_filter(string_split(topic_names, '|'), lambda t: {trim('t')} != '')[1]"
)

SILVER_INDICATORS = f"""
SELECT run_id, source_id, source_name, indicator_code, indicator_name, source_unit, alias, name_ru,
       coalesce(r.category, topic) AS category,
       CASE WHEN alias IS NOT NULL THEN 'registry' WHEN topic = 'uncategorized' THEN 'missing'
            ELSE 'provider_topic' END AS category_source,
       coalesce(r.role, 'unassigned') AS role, coalesce(r.unit, source_unit) AS unit,
       coalesce(r.display_unit, source_unit, r.unit) AS display_unit,
       CASE WHEN r.unit IS NOT NULL THEN 'registry' WHEN source_unit IS NOT NULL THEN 'provider'
            ELSE 'missing' END AS unit_source,
       alias IS NOT NULL AS is_registered, source_note, source_organization, topic_ids, topic_names,
       started_at AS loaded_at
FROM (
    SELECT *, coalesce(nullif({slugify(_FIRST_TOPIC, "_")}, ''), 'uncategorized') AS topic FROM ({NORMALIZED_INDICATORS})
) JOIN ingest_scopes USING (run_id) LEFT JOIN ({REGISTRY}) r USING (source_id, indicator_code)
"""

SILVER_OBSERVATIONS = f"""
WITH indicators AS ({SILVER_INDICATORS})
SELECT run_id, source_id, indicator_code, o.indicator_name, alias AS indicator_alias, name_ru AS indicator_name_ru,
       category AS indicator_category, category_source, role AS indicator_role, country_code, country_name, year, value,
       dimensions_json, dimension_count, o.source_unit, unit, display_unit, unit_source, is_registered,
       observation_status, decimal_scale, is_missing, started_at AS loaded_at
FROM ({OBSERVATIONS}) o JOIN ingest_scopes USING (run_id) LEFT JOIN indicators USING (run_id, source_id, indicator_code)
WHERE run_id NOT IN (SELECT run_id FROM indicators GROUP BY run_id, source_id, indicator_code HAVING count(*) > 1)
"""


def _rule_sql(
    name: str, violations_query: str, severity: str = "failed", applies: str = "true"
) -> str:
    """Build SQL for a rule's result per run, summing ``violations_query``'s (run_id, amount) rows into ``affected_rows``."""
    return f"""
    SELECT run_id, '{name}' AS name, if(sum(amount) > 0, '{severity}', 'passed') AS status,
           greatest(sum(amount), 0)::BIGINT AS affected_rows
    FROM scopes LEFT JOIN ({violations_query}) AS findings (run_id, amount) USING (run_id) WHERE {applies} GROUP BY run_id
    """


def _basic_rules_sql(dataset: str, key: str) -> str:
    return f"""
    {_rule_sql(f"{dataset}.nonempty", "SELECT run_id, 1 FROM scopes ANTI JOIN checked USING (run_id)")} UNION ALL
    {_rule_sql(f"{dataset}.required_columns", "SELECT run_id, 0 FROM scopes")} UNION ALL
    {_rule_sql(f"{dataset}.unique_key", f"SELECT run_id, count(*) FROM checked GROUP BY run_id, {key} HAVING count(*) > 1")}
    """


def _missing_keys_sql(left_table: str, right_table: str, key: str) -> str:
    return f"SELECT run_id, 1 FROM (SELECT run_id, {key} FROM {left_table} EXCEPT SELECT run_id, {key} FROM {right_table})"


def _selected_indicators_sql(condition: str) -> str:
    return f"SELECT run_id, 1 FROM selected SEMI JOIN (FROM checked WHERE {condition}) USING (run_id, {_INDICATOR_KEY})"


_INDICATOR_KEY = "source_id, indicator_code"

COUNTRY_CHECKS = f"""
WITH scopes AS ({SCOPES}), requested AS ({REQUESTED_COUNTRIES}), checked AS ({SILVER_COUNTRIES})
{_basic_rules_sql("countries", "country_code")} UNION ALL
{_rule_sql("countries.scope_present", _missing_keys_sql("requested", "checked", "country_code"))} UNION ALL
{_rule_sql("countries.no_aggregates", "SELECT run_id, 1 FROM checked WHERE is_aggregate", applies="exclude_aggregates")}
"""

INDICATOR_CHECKS = f"""
WITH scopes AS ({SCOPES}), selected AS ({SELECTED_INDICATORS}), checked AS ({SILVER_INDICATORS})
{_basic_rules_sql("indicators", _INDICATOR_KEY)} UNION ALL
{_rule_sql("indicators.scope_present", _missing_keys_sql("selected", "checked", _INDICATOR_KEY))} UNION ALL
{_rule_sql("indicators.selected_units", _selected_indicators_sql(f"{clean('unit')} = ''"), "warning")} UNION ALL
{_rule_sql("indicators.selected_categories", _selected_indicators_sql(f"{clean('category')} IN ('', 'uncategorized')"), "warning")}
"""

_OUTSIDE_PERIOD = """
SELECT run_id, 1 FROM checked JOIN scopes USING (run_id) WHERE year IS NULL OR year < start_year OR year > end_year
"""

_MISSING_OBSERVATION_KEYS = """
SELECT run_id, list_unique(codes)::BIGINT * (end_year::BIGINT - start_year + 1) FROM scopes JOIN selected USING (run_id)
UNION ALL SELECT run_id, -1 FROM checked GROUP BY run_id, source_id, indicator_code, country_code, year
"""

OBSERVATION_CHECKS = f"""
WITH scopes AS ({SCOPES}), requested AS ({REQUESTED_COUNTRIES}), selected AS ({SELECTED_INDICATORS}), checked AS ({OBSERVATIONS})
{_basic_rules_sql("observations", OBSERVATION)} UNION ALL
{_rule_sql("observations.country_scope", _missing_keys_sql("checked", "requested", "country_code"))} UNION ALL
{_rule_sql("observations.indicator_scope", _missing_keys_sql("checked", "selected", _INDICATOR_KEY))} UNION ALL
{_rule_sql("observations.year_range", _OUTSIDE_PERIOD)} UNION ALL
{_rule_sql("observations.value_completeness", "SELECT run_id, 1 FROM checked WHERE value IS NULL", "warning")} UNION ALL
{_rule_sql("observations.key_coverage", _MISSING_OBSERVATION_KEYS, "warning")}
"""


def _violations_sql(
    name: str,
    key: str,
    from_clause: str,
    count_expr: str = "1",
    status: str = "failed",
    having: str = "true",
) -> str:
    return f"""(SELECT run_id, '{name}' AS name, '{status}' AS status, {key}, {count_expr}::BIGINT AS affected
                FROM {from_clause} GROUP BY run_id, {key} HAVING {having})"""


_SELECTED_INDICATOR_METADATA = (
    f"indicators SEMI JOIN selected USING (run_id, {_INDICATOR_KEY})"
)
_EXPECTED_KEYS = """
(SELECT *, unnest(generate_series(greatest(start_year, 1960), least(end_year, 2100)))::INT AS year
 FROM scopes JOIN requested USING (run_id) JOIN selected USING (run_id))
"""
_VIOLATIONS_BY_RULE = [
    _violations_sql(
        "countries.unique_key",
        "country_code",
        "countries",
        "count(*)",
        having="count(*) > 1",
    ),
    _violations_sql(
        "countries.scope_present",
        "country_code",
        "requested ANTI JOIN countries USING (run_id, country_code)",
    ),
    _violations_sql(
        "countries.no_aggregates",
        "country_code",
        "countries JOIN scopes USING (run_id) WHERE is_aggregate AND exclude_aggregates",
        "count(*)",
    ),
    _violations_sql(
        "indicators.unique_key",
        _INDICATOR_KEY,
        "indicators",
        "count(*)",
        having="count(*) > 1",
    ),
    _violations_sql(
        "indicators.scope_present",
        _INDICATOR_KEY,
        f"selected ANTI JOIN indicators USING (run_id, {_INDICATOR_KEY})",
    ),
    _violations_sql(
        "indicators.selected_units",
        _INDICATOR_KEY,
        f"{_SELECTED_INDICATOR_METADATA} WHERE {clean('unit')} = ''",
        status="warning",
    ),
    _violations_sql(
        "indicators.selected_categories",
        _INDICATOR_KEY,
        f"{_SELECTED_INDICATOR_METADATA} WHERE {clean('category')} IN ('', 'uncategorized')",
        status="warning",
    ),
    _violations_sql(
        "observations.unique_key",
        OBSERVATION,
        "facts",
        "count(*)",
        having="count(*) > 1",
    ),
    _violations_sql(
        "observations.country_scope",
        "country_code",
        "facts ANTI JOIN requested USING (run_id, country_code)",
    ),
    _violations_sql(
        "observations.indicator_scope",
        _INDICATOR_KEY,
        f"facts ANTI JOIN selected USING (run_id, {_INDICATOR_KEY})",
    ),
    _violations_sql(
        "observations.year_range",
        OBSERVATION,
        "facts JOIN scopes USING (run_id) WHERE year IS NULL OR year < start_year OR year > end_year",
        "count(*)",
    ),
    _violations_sql(
        "observations.value_completeness",
        OBSERVATION,
        "facts WHERE value IS NULL",
        "count(*)",
        "warning",
    ),
    _violations_sql(
        "observations.key_coverage",
        f"{_INDICATOR_KEY}, country_code, year",
        f"{_EXPECTED_KEYS} ANTI JOIN facts USING (run_id, {_INDICATOR_KEY}, country_code, year)",
        status="warning",
    ),
]

QUALITY_VIOLATIONS = f"""
WITH scopes AS ({SCOPES}), requested AS ({REQUESTED_COUNTRIES}), selected AS ({SELECTED_INDICATORS}),
     countries AS ({SILVER_COUNTRIES}), indicators AS ({SILVER_INDICATORS}),
     facts AS (FROM ({OBSERVATIONS}) SEMI JOIN scopes USING (run_id))
SELECT run_id, name, status, {_INDICATOR_KEY}, country_code, year, dimensions_json, affected
FROM ({" UNION ALL BY NAME ".join(_VIOLATIONS_BY_RULE)})
"""
