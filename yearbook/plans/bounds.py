"""Size limits for collecting data to the driver and broadcasting it."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from yearbook.errors import LimitError
from yearbook.plans.scratch import materialize

MAX_COLLECTED_ROWS = 50_000
MAX_BROADCAST_ROWS = 50_000
MAX_BROADCAST_BYTES = 16 * 2**20


def collect_bounded(
    df: DataFrame, description: str, max_rows: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect all rows in order. Raise `LimitError` rather than truncate if there are more than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise LimitError(f"more than {max_rows} {description}")
    return rows


def materialize_lookup(
    df: DataFrame, label: str, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a lookup table for use on the right side of joins.

    A table within the size limits is broadcast, which avoids shuffling the other side on skewed,
    low-cardinality keys. A larger one is written to a scratch table for a shuffle join.
    """
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > MAX_BROADCAST_BYTES:
        return materialize(df, label)
    return F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))
