"""Data quality checks that run before a mart is built, to catch errors that joins and pivots would mask."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.errors import MartError
from yearbook.functions.years import union_years, year_count
from yearbook.panel import FIRST_YEAR, LAST_YEAR
from yearbook.plans.joins import union_all
from yearbook.sources import schemas

_MAX_REPORTED_ERRORS = 5


def raise_on_violations(*violations: DataFrame) -> None:
    """Raise if any of the single-column DataFrames of error messages is non-empty. All are checked in one job."""
    if violations:
        messages = union_all(*[df.toDF("problem") for df in violations]).orderBy(
            "problem"
        )
        if errors := messages.limit(_MAX_REPORTED_ERRORS).collect():
            raise MartError("; ".join(row.problem for row in errors))


def conform_to_schema(
    df: DataFrame, schema: str, required: Sequence[str], table_name: str
) -> DataFrame:
    """Add missing schema columns as typed nulls. Raises if a ``required`` column is missing."""
    missing = {
        column: dtype
        for column, dtype in schemas.columns(schema).items()
        if column not in df.columns
    }
    if missing_required := [column for column in required if column in missing]:
        raise MartError(f"{table_name} lack the columns {', '.join(missing_required)}")
    return (
        df.withColumns(
            {column: F.lit(None).cast(dtype) for column, dtype in missing.items()}
        )
        if missing
        else df
    )


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], entity_name: str
) -> DataFrame:
    """Return an error message for each duplicate key."""
    duplicates = df.groupBy(*key_cols).count().filter("count > 1")
    return duplicates.select(
        F.concat(F.lit(f"repeated {entity_name}: "), F.concat_ws(":", *key_cols))
    )


def find_pivot_conflicts(series: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return an error message for each country and wide column with duplicate or invalid years.

    Comparing the row count with the distinct ``years`` needs only one row per series rather than one per fact.
    The ``within`` columns are extra grouping keys that separate runs, and precede the message in the output.
    """
    column_stats = series.groupBy(*within, "country_code", "wide_column").agg(
        F.sum("row_count").alias("row_count"),
        F.bool_and("is_dated").alias("is_dated"),
        union_years("years").alias("years"),
    )
    error = F.when(
        ~F.col("is_dated"), f"no year within {FIRST_YEAR}-{LAST_YEAR}:"
    ).when(year_count("years") < F.col("row_count"), "two values for one cell:")
    return column_stats.filter(error.isNotNull()).select(
        *within, F.concat_ws(" ", error, "country_code", "wide_column")
    )


def find_invalid_slices(parsed_slices: DataFrame) -> DataFrame:
    """Return an error message for each parsed slice whose ``dimensions_json`` is not a JSON object."""
    return parsed_slices.filter("slice_status != 'ok'").selectExpr(
        "concat('unusable slice text: ', dimensions_json)"
    )
