"""Builders for small test tables. All names and values are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yearbook.sources import schemas
from yearbook.sources.star import Run

DEFAULT_RUN_ID = "r1"
BASE_TIME = datetime(2026, 3, 1, 12, tzinfo=UTC)


def make_timestamp(hours: float) -> datetime:
    """Return `BASE_TIME` offset by the given number of hours."""
    return BASE_TIME + timedelta(hours=hours)


def make_fact(
    code: str, country: str, year: int, value: float | None, **overrides
) -> dict:
    """Build a fact row for the default run and source."""
    key = {
        "run_id": DEFAULT_RUN_ID,
        "source_id": 2,
        "indicator_code": code,
        "dimensions_json": "{}",
        "country_code": country,
    }
    return (
        key
        | {
            "year": year,
            "value": value,
            "is_missing": value is None,
            "loaded_at": BASE_TIME,
        }
        | overrides
    )


def make_series(
    code: str, country: str, first_year: int, values: Sequence, **overrides
) -> list[dict]:
    """Build fact rows for consecutive years. ``None`` produces a null value, and ``...`` skips the year."""
    year_values = enumerate(values, first_year)
    return [
        make_fact(code, country, year, value, **overrides)
        for year, value in year_values
        if value is not ...
    ]


def make_country(code: str, name: str = "", **overrides) -> dict:
    """Build a country dimension row for the default run."""
    return {
        "run_id": DEFAULT_RUN_ID,
        "country_code": code,
        "country_name": name,
        "loaded_at": BASE_TIME,
    } | overrides


def make_indicator(code: str, alias: str | None = None, **overrides) -> dict:
    """Build an indicator dimension row for the default run and source."""
    return {
        "run_id": DEFAULT_RUN_ID,
        "source_id": 2,
        "indicator_code": code,
        "alias": alias,
        "loaded_at": BASE_TIME,
    } | overrides


def make_ledger_row(
    run_id: str = DEFAULT_RUN_ID, hours: float = 0, status: str = "loaded"
) -> dict:
    """Build a row for the ETL run ledger."""
    return {
        "run_id": run_id,
        "loaded_at": make_timestamp(hours),
        "source_path": f"silver/{run_id}",
        "status": status,
    }


def make_registry_entry(
    alias: str, code: str, role: str = "feature", **overrides
) -> dict:
    """Build an enabled indicator registry entry for the default source."""
    return {
        "alias": alias,
        "code": code,
        "name_ru": "Имя",
        "category": "main",
        "role": role,
        "enabled": True,
    } | overrides


def make_setting_rows(*settings: tuple) -> list[dict]:
    """Build mart setting rows from (kind, name, content) or (kind, name, content, round_digits) tuples."""
    columns = ("kind", "name", "content", "round_digits")
    return [
        {"line_no": line_no} | dict(zip(columns, setting))
        for line_no, setting in enumerate(settings, 1)
    ]


def make_arrow_table(schema: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or table name; omitted columns are null."""
    spark_schema = StructType.fromDDL(schemas.SCHEMAS_BY_TABLE.get(schema, schema))
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def make_df(spark: SparkSession, schema: str, rows: Iterable[dict] = ()) -> DataFrame:
    """Build a DataFrame from rows; see `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_run(
    spark: SparkSession,
    facts=(),
    countries=(),
    indicators=(),
    run_id: str = DEFAULT_RUN_ID,
) -> Run:
    """Build a run from the given rows, overriding each row's ``run_id``."""
    tables = {
        "dim_country": countries,
        "dim_indicator": indicators,
        "fact_observation": facts,
    }
    return Run(
        *[
            make_df(spark, name, [row | {"run_id": run_id} for row in tables[name]])
            for name in tables
        ],
        run_id,
    )


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all tables to ``data_dir``, leaving unspecified ones empty. Requires an active Spark session."""
    data_dir.mkdir(exist_ok=True)
    for name in schemas.SCHEMAS_BY_TABLE:
        append_table_file(data_dir, name, tables.get(name, ()))
    return str(data_dir)


def append_table_file(
    data_dir: Path | str, table_name: str, rows: Iterable[dict]
) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts of Python values, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Collect rows into a dict indexed by ``key_columns``, asserting that the key is unique."""
    rows = collect_rows(df)
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else get_values(row, *key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
    return rows_by_key


def get_values(row: dict, *columns: str) -> tuple:
    """Return the row's values for the given columns."""
    return tuple(row[column] for column in columns)
