"""Gold marts, stored in the warehouse alongside the runs they were released with."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.plans.joins import union_all

GOLD_TABLES = ["gold_wide", "gold_catalog", "gold_columns"]
GOLD_COUNTS = ["wide_rows", "catalog_rows", "wide_values"]


class GoldMarts(NamedTuple):
    """A single run's wide mart (including derived metrics) and metric catalog."""

    wide: DataFrame
    catalog: DataFrame


class GoldTables(NamedTuple):
    """Gold marts for any number of runs, with a ``run_id`` on every row.

    ``wide`` has one column per metric across all runs. ``columns`` has one row per run, where ``names`` lists that
    run's stored and derived metrics in order.
    """

    wide: DataFrame
    catalog: DataFrame
    columns: DataFrame

    def of_run(self, run_id: str) -> GoldMarts:
        """Return a single run's marts, with only that run's metric columns in their original order."""
        wide_df, catalog_df, columns_df = (
            df.filter(F.col("run_id") == run_id) for df in self
        )
        non_metric_cols = wide_df.drop(*metric_columns(wide_df.columns)).columns
        return GoldMarts(
            wide_df.select(*non_metric_cols, *columns_df.first().names), catalog_df
        )

    def row_counts(self) -> DataFrame:
        """Count the wide mart rows, catalog rows and non-null metric values per run."""
        metric_values = F.array(*metric_columns(self.wide.columns))
        combined_df = union_all(
            self.wide.select(
                "run_id", F.size(F.array_compact(metric_values)).alias("filled")
            ),
            self.catalog.selectExpr("run_id", "true AS is_metric"),
        )
        counts = F.count("filled"), F.count("is_metric"), F.sum("filled")
        return combined_df.groupBy("run_id").agg(
            *[count.alias(name) for count, name in zip(counts, GOLD_COUNTS)]
        )


def metric_columns(wide_columns: list[str]) -> list[str]:
    """Return a wide mart's stored and derived metric columns, which are all the columns after ``year``."""
    return wide_columns[wide_columns.index("year") + 1 :]
