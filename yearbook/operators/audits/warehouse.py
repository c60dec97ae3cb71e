"""Reconcile the run ledger with the star schema tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.rules import first_matching_rule
from yearbook.panel import INDICATOR_KEY
from yearbook.plans.joins import union_all
from yearbook.sources.star import LOADED, StarTables

_KEY = ["run_id", "country_code", *INDICATOR_KEY]


def audit_warehouse(star: StarTables, ledger: DataFrame) -> DataFrame:
    """Return row counts and the first applicable ``finding`` for each run in the ledger or the star schema.

    The facts are scanned once and counted by country and by indicator. Only these
    counts are matched against the dimension rows.
    """
    fact_counts = star.facts.groupingSets(
        [["run_id", "country_code"], ["run_id", *INDICATOR_KEY]], *_KEY
    ).agg(F.count("*").alias("facts"))
    dimension_keys = union_all(
        star.countries.select("run_id", "country_code"),
        star.indicators.select("run_id", *INDICATOR_KEY),
    )
    key_counts = (
        union_all(fact_counts, dimension_keys)
        .groupBy(*_KEY)
        .agg(
            F.sum("facts").alias("facts"),
            F.expr("count_if(facts IS NULL) AS descriptions"),
        )
    )
    is_country = "country_code IS NOT NULL"
    is_indicator = "indicator_code IS NOT NULL"
    runs = (
        union_all(key_counts, ledger.select("run_id", "status"))
        .groupBy("run_id")
        .agg(
            F.max("status").alias("status"),
            _sum_where("descriptions", is_country).alias("countries"),
            _sum_where("descriptions", is_indicator).alias("indicators"),
            _sum_where("facts", is_country).alias("observations"),
            _sum_where("facts", f"{is_country} AND descriptions = 0").alias(
                "facts_without_country"
            ),
            _sum_where("facts", f"{is_indicator} AND descriptions = 0").alias(
                "facts_without_indicator"
            ),
        )
    )
    finding = first_matching_rule(
        unregistered="status IS NULL",
        not_loaded=F.col("status") != LOADED,
        no_facts="observations = 0",
        undescribed_facts="facts_without_country + facts_without_indicator > 0",
        otherwise="ok",
    )
    return runs.withColumn("finding", finding)


def _sum_where(column_name: str, condition: str) -> Column:
    return F.expr(f"coalesce(sum({column_name}) FILTER (WHERE {condition}), 0)")
