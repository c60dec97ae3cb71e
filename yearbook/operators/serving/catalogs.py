"""Catalogs of a run's queryable countries and indicators, limited to those that have facts.

For a warehouse run, these are built from the stored series summary without scanning the fact table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.functions.text import metric_key, trim_to_null
from yearbook.operators.serving.views import COUNTRY_LABELS, with_indicator_labels
from yearbook.panel import INDICATOR_KEY, METRIC
from yearbook.sources.star import Run


def build_run_summary(run: Run, ledger: DataFrame) -> DataFrame:
    """Compute the run's exact counts and scope in a single pass. Return one row, or no rows if there is no run."""
    inventory = run.inventory(
        "country_code", *INDICATOR_KEY, "row_count", "first_year", "last_year"
    )
    stats_by_key = inventory.groupingSets(
        [["country_code"], INDICATOR_KEY], "country_code", *INDICATOR_KEY
    ).agg(
        F.sum("row_count").alias("facts"),
        F.min("first_year").alias("start_year"),
        F.max("last_year").alias("end_year"),
    )
    totals = stats_by_key.agg(
        run.id_column(),
        F.count("country_code").alias("country_count"),
        F.count("indicator_code").alias("indicator_count"),
        F.expr(
            "coalesce(sum(facts) FILTER (WHERE country_code IS NULL), 0) AS observation_count"
        ),
        F.min("start_year").alias("start_year"),
        F.max("end_year").alias("end_year"),
        F.sort_array(F.collect_set("source_id")).alias("source_ids"),
    )
    loaded_at = (
        ledger.filter(F.col("run_id") == F.lit(run.run_id)).select("loaded_at").scalar()
    )
    return totals.select(
        "run_id", loaded_at.alias("loaded_at"), *totals.columns[1:]
    ).filter("run_id IS NOT NULL")


def build_country_catalog(run: Run, labels: DataFrame) -> DataFrame:
    """Return one row per country that has facts, with its metadata and translated label."""
    countries = run.inventory("country_code").distinct()
    enriched = countries.join(
        run.countries.select("country_code", *COUNTRY_LABELS), "country_code", "left"
    )
    return enriched.join(labels, "country_code", "left").select(
        run.id_column(),
        "country_code",
        "country_name",
        trim_to_null("region_name").alias("region_name"),
        trim_to_null("income_level_name").alias("income_level_name"),
        "country_label",
        "longitude",
        "latitude",
    )


def build_indicator_catalog(run: Run) -> DataFrame:
    """Return one row per indicator that has facts, with its labels and sorted dimension ``slices``."""
    # Deduplicate first: distinct is a fast hash aggregate that leaves few rows for the slower collect_list.
    indicators = (
        run.inventory(*METRIC, "indicator_alias")
        .distinct()
        .groupBy(*INDICATOR_KEY)
        .agg(
            F.min("indicator_alias").alias("own_alias"),
            F.sort_array(F.array_distinct(F.collect_list("dimensions_json"))).alias(
                "slices"
            ),
        )
    )
    return with_indicator_labels(indicators, run).select(
        run.id_column(),
        *INDICATOR_KEY,
        metric_key().alias("metric_key"),
        F.coalesce("indicator_alias", "own_alias").alias("alias"),
        "indicator_name",
        "indicator_name_ru",
        F.col("indicator_category").alias("category"),
        "unit",
        "display_unit",
        "slices",
    )
