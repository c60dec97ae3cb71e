"""Trend and correlation results for a batch of requested series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions.rules import all_matching_rules, first_matching_rule
from yearbook.functions.statistics import pearson
from yearbook.operators.analytics.trends import TREND_COLUMNS, describe_trends
from yearbook.operators.requests.batch import filter_to_period
from yearbook.operators.serving.views import with_indicator_labels
from yearbook.panel import SERIES
from yearbook.sources.star import Run


def compute_trends(requested_series: DataFrame, run: Run) -> DataFrame:
    """Compute the trend of each request's single series over its period, including the data points as evidence."""
    points = filter_to_period(requested_series).select(
        "request_id", *SERIES, F.inline_outer("points")
    )
    evidence = F.expr(
        "sort_array(collect_list(if(year IS NULL, NULL, struct(year, value)))) AS evidence"
    )
    trends = describe_trends(points, ["request_id", *SERIES], evidence)
    return with_indicator_labels(trends, run).select(
        "request_id",
        first_matching_rule(no_data="size(evidence) = 0", otherwise="ok").alias(
            "status"
        ),
        run.id_column(),
        *SERIES,
        "unit",
        *TREND_COLUMNS,
        F.col("evidence.year").alias("evidence_years"),
        F.col("evidence.value").alias("evidence_values"),
    )


def compute_correlations(requested_series: DataFrame) -> DataFrame:
    """Compute the correlation between each request's two metrics across its countries and years.

    ``pairs`` lists the (country_code, year, x, y) with both values non-null, where x is the first requested metric.
    """
    request_columns = ["request_id", "method", "min_observations"]
    points = filter_to_period(requested_series).select(
        *request_columns, "country_code", "is_x", "is_y", F.inline_outer("points")
    )
    # An empty series yields one row with a null year, so its request still gets a result.
    country_years = (
        points.repartition("request_id")
        .groupBy(*request_columns, "country_code", "year")
        .agg(
            *[F.expr(f"max(if(is_{side}, value, NULL)) AS {side}") for side in "xy"],
            *[
                F.expr(f"bool_or(is_{side} AND year IS NOT NULL) AS has_{side}")
                for side in "xy"
            ],
            F.expr("bool_or(is_x AND is_y) AS is_same"),
        )
        .withColumn("is_pair", F.expr("x IS NOT NULL AND y IS NOT NULL"))
    )
    request_stats = (
        country_years.withColumns(
            {f"{side}_score": _value_or_rank(side) for side in "xy"}
        )
        .groupBy(*request_columns)
        .agg(
            pearson("x_score", "y_score").alias("coefficient"),
            F.count_if("is_pair").alias("sample_size"),
            F.expr("count(year) - count_if(is_pair) AS dropped_pairs"),
            F.expr(
                "sort_array(collect_list(if(is_pair, struct(country_code, year, x, y), NULL))) AS pairs"
            ),
            F.expr("bool_or(has_x) AND bool_or(has_y) AS has_data"),
            F.bool_or("is_same").alias("is_same"),
        )
    )
    status = first_matching_rule(
        same_metric="is_same",
        no_data="NOT has_data",
        too_few="sample_size < min_observations",
        zero_variance="coefficient IS NULL",
        otherwise="ok",
    )
    results = request_stats.withColumn("status", status).selectExpr(
        "request_id",
        "method",
        "status",
        "if(status = 'ok', coefficient, NULL) AS coefficient",
        "sample_size",
        "dropped_pairs",
        "array_distinct(pairs.country_code) AS countries_used",
        "sort_array(array_distinct(pairs.year)) AS years_used",
        "pairs",
    )
    warnings = all_matching_rules(
        not_causation="true", pooled="size(countries_used) > 1 AND size(years_used) > 1"
    )
    return results.withColumn("warnings", warnings)


def _value_or_rank(side: str) -> Column:
    """Return the correlation input for x or y: its value, or its average rank among complete pairs for Spearman."""
    rank_window = Window.partitionBy("request_id", "is_pair").orderBy(side)
    mean_rank = (F.rank().over(rank_window) + F.count("*").over(rank_window)) / 2
    return F.when(
        F.col("is_pair"),
        F.when(F.col("method") == "spearman", mean_rank).otherwise(F.col(side)),
    )
