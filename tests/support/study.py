"""A small synthetic panel dataset with a known structure and many edge cases."""

import numpy as np

from tests.support.tables import (
    make_country,
    make_ledger_row,
    make_registry_entry,
    make_series,
)

FIRST_YEAR, YEARS = 2000, 18


def make_study_tables_with_outliers() -> dict[str, list[dict]]:
    """Build tables for 60 countries whose indicators share one latent factor, plus a few outliers."""
    rng = np.random.default_rng(9)
    facts, countries = [], []
    for i, latent_factor in enumerate(rng.normal(size=60)):
        code = f"C{chr(65 + i // 26)}{chr(65 + i % 26)}"
        random_walks = (
            latent_factor
            + rng.normal(0, 0.3, (3, 1))
            + rng.normal(0.05, 0.03, (3, YEARS)).cumsum(axis=1)
        )
        for indicator, values in (
            ("OUT", np.exp(8 + random_walks[0])),
            ("A", 50 + 10 * random_walks[1]),
            ("B", -random_walks[2]),
        ):
            draws = rng.random(YEARS)
            with_gaps = [
                None if draw < 0.05 else ... if draw < 0.1 else value
                for value, draw in zip(values, draws)
            ]
            facts += make_series(indicator, code, FIRST_YEAR, with_gaps)
        countries.append(
            make_country(
                code,
                income_level_name=(
                    " " if i < 3 else "High" if latent_factor > 0 else "Low"
                ),
            )
        )
    cloned_facts = [
        row | {"country_code": "TWIN"} for row in facts if row["country_code"] == "CAA"
    ]
    constant_facts = [
        row | {"indicator_code": "FLAT", "value": 0.1}
        for row in facts
        if row["indicator_code"] == "A"
    ]
    time_trend_facts = [
        row | {"indicator_code": "AGE", "value": row["year"] / 3}
        for row in constant_facts
    ]
    edge_cases = [
        *make_series("OUT", "ODD", FIRST_YEAR, [3000.0, 0.0, -5.0]),
        *make_series("A", "ODD", FIRST_YEAR, [50.1] * YEARS),
        *make_series("B", "ODD", FIRST_YEAR, [0.0] * YEARS),
        *make_series("A", "SINGLE", FIRST_YEAR, [..., 47.0]),
        *make_series("B", "SINGLE", FIRST_YEAR, [None] * YEARS),
        *make_series(
            "OUT", "CAA", FIRST_YEAR, [1e15] * YEARS, dimensions_json='{"Sex":"F"}'
        ),
        *make_series("OUT", "CAA", FIRST_YEAR, [1.0] * YEARS, source_id=6),
        *make_series("OUT", "CAA", 2050, [1.0], run_id="older"),
    ]
    registry_entries = [
        make_registry_entry("output", "OUT", "target"),
        make_registry_entry("a", "A"),
        make_registry_entry("b", "B"),
    ]
    return {
        "etl_run": [make_ledger_row(), make_ledger_row("older", -1)],
        "indicator_registry": [
            *registry_entries,
            make_registry_entry("flat", "FLAT", enabled=False),
        ],
        "dim_country": countries,
        "fact_observation": facts
        + cloned_facts
        + constant_facts
        + time_trend_facts
        + edge_cases,
    }
