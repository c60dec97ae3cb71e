"""Request batches and the join to their requested series."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.operators.requests.resolution import build_metric_lookup
from yearbook.operators.requests.validation import OPTIONS, validate_requests
from yearbook.panel import SERIES
from yearbook.plans.joins import lookup
from yearbook.plans.scratch import materialize
from yearbook.sources.star import Run

# Sort order for the series within a request.
SERIES_ORDER = ["country_code", "source_id", "indicator_code", "dimensions_json"]

# Spark SQL for the years in which a requested series has a non-null value, in ascending order.
VALUE_YEARS = "filter(points, p -> p.value IS NOT NULL).year"


@dataclass(frozen=True)
class RequestBatch:
    """Validated requests and the run they are evaluated against."""

    run: Run
    requests: DataFrame

    @classmethod
    def prepare(cls, run: Run, requests: DataFrame, settings: DataFrame) -> Self:
        """Validate the requests and materialize the result so validation runs only once."""
        return cls(
            run,
            materialize(
                validate_requests(requests, run, build_metric_lookup(run, settings)),
                "requests",
            ),
        )

    def asked(self) -> DataFrame:
        """Return one row per valid request, country and metric, with the request's options.

        ``is_x`` and ``is_y`` flag the request's first and last metric, the two variables of a correlation.
        """
        return (
            self.requests.filter("status = 'ok'")
            .withColumn("country_code", F.explode("countries"))
            .select("*", F.posexplode("metrics").alias("index", "metric"))
            .withColumns(
                {
                    "is_x": F.expr("index = 0"),
                    "is_y": F.expr("index = size(metrics) - 1"),
                }
            )
            .select(
                "request_id",
                "tool",
                *OPTIONS,
                "is_x",
                "is_y",
                "metric.*",
                "country_code",
            )
        )

    def asked_series(self, *fact_columns: str) -> DataFrame:
        """Join the rows from `asked` to the ``points`` of their series.

        ``points`` is an array of (year, value, ``fact_columns``) structs sorted by year, and is empty if the
        run lacks the series. Only requested series are read and aggregated, each once regardless of how many
        requests share it. Downstream tools then operate per request.
        """
        requested = self.asked()
        points = F.sort_array(F.collect_list(F.struct("year", "value", *fact_columns)))
        series = (
            self.run.facts_of(requested).groupBy(*SERIES).agg(points.alias("points"))
        )
        return lookup(requested, series, SERIES).withColumn(
            "points", F.expr("coalesce(points, array())")
        )


def filter_to_period(requested_series: DataFrame) -> DataFrame:
    """Filter ``points`` to the request's ``start_year`` through ``end_year``. A null bound means unbounded."""
    in_period = (
        "p.year BETWEEN coalesce(start_year, p.year) AND coalesce(end_year, p.year)"
    )
    return requested_series.withColumn(
        "points", F.expr(f"filter(points, p -> {in_period})")
    )
