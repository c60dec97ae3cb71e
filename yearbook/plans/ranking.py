"""Exact ranks and medians within groups of any size.

A window function processes each group in a single task. That is the cheapest plan when all groups are
small, so group sizes are checked first. Larger groups are split into value ranges called *bands*. The
split points only affect how work is distributed: results are exact either way.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.plans.bounds import materialize_lookup
from yearbook.plans.joins import lookup
from yearbook.plans.scratch import materialize

# Config key and default for the maximum number of rows from one group that a single task may process.
ROWS_PER_TASK_SETTING = "spark.yearbook.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

# Bands only exceed that limit if it would require more split points than this across all groups.
_MAX_SPLIT_POINTS = 500_000
# Number of sampled values between adjacent split points. With 16, band sizes vary by about 25%.
_SAMPLES_PER_BAND = 16

# Zero-based positions of a group's two middle values. They are equal when the group size is odd.
_MEDIAN_POSITIONS = ("(group_size - 1) div 2", "group_size div 2")


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    id_cols: Sequence[str],
    largest: int | None = None,
) -> DataFrame:
    """Add per-group ranks and statistics for the non-null ``value`` column.

    - ``rows_below`` and ``rows_tied``: counts of rows with a smaller and an equal value (including the current row)
    - ``rank``: descending dense rank, starting at 1
    - ``group_size``, ``mean`` and ``median``: computed over the whole group
    - ``others_mean``: leave-one-out mean; null for single-row groups

    ``id_cols`` uniquely identify a row within its group. ``largest`` is an optional upper bound on the
    group size; it is computed if omitted.
    """
    if _fits_one_task(df, group_cols, largest):
        ranked = _rank_in_one_window(df, group_cols, value)
    else:
        ranked = _rank_in_bands(
            _with_bands(df, group_cols, value, id_cols), group_cols, value
        )
    # Subtracting a dominant value from the total would cause catastrophic cancellation. Only a group's
    # minimum or maximum can dominate, so the totals excluding those are summed separately.
    others_total = f"""
        CASE WHEN rows_tied = 1 AND rows_below = 0 THEN _without_least
             WHEN rows_tied = 1 AND rank = 1 THEN _without_greatest
             ELSE _total - {value} END
    """
    return ranked.selectExpr(
        *df.columns,
        "rows_below",
        "rows_tied",
        "rank",
        "group_size",
        "_total / group_size AS mean",
        "_lower_middle / 2 + _upper_middle / 2 AS median",
        f"try_divide({others_total}, group_size - 1) AS others_mean",
    )


def compute_mean_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    values: Sequence[str],
    id_cols: Sequence[str],
    largest: int,
    row_count: int,
) -> DataFrame:
    """Return ``group_cols`` and the per-group rank of each non-null column in ``values``. Ties get their mean rank.

    ``largest`` is the size of the largest group and ``row_count`` the size of ``df``. All columns share one pass to
    find the split points and one to count the rows per band. Only those counts are written to disk.
    """
    if _fits_one_task(df, group_cols, largest):
        return df.select(
            *group_cols,
            *[_mean_rank(group_cols, value).alias(value) for value in values],
        )
    banded = _with_multi_column_bands(
        df, group_cols, values, id_cols, row_count
    ).select(*group_cols, *values, "_bands", "_salts")
    # A non-outer explode infers a filter, which would triple in size per binary search step when pushed down.
    exploded = banded.select(
        *group_cols, F.posexplode_outer("_bands").alias("_side", "_band")
    )
    offsets = materialize(
        _compute_band_totals(exploded, [*group_cols, "_side"]).drop("group_size"),
        "rank-offsets",
    )
    for i, value in enumerate(values):
        with_band = banded.selectExpr(
            "*", f"{i} AS _side", f"_bands[{i}] AS _band", f"_salts[{i}] AS _salt"
        )
        local_ranks = with_band.withColumn(
            value, _mean_rank(["_band", "_salt", *group_cols], value)
        )
        rank = F.expr(f"_rows_before + if(_band % 2 = 1, (_rows + 1) / 2, {value})")
        banded = (
            lookup(local_ranks, offsets, [*group_cols, "_side", "_band"])
            .withColumn(value, rank)
            .select(*banded.columns)
        )
    return banded.select(*group_cols, *values)


def compute_group_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    id_cols: Sequence[str],
    largest: int | None = None,
) -> DataFrame:
    """Return one row per group with its ``group_size`` and the exact ``median`` of the non-null ``value`` column.

    Spark's exact median holds a group's distinct values in memory. Large groups are therefore first clamped
    to the bands containing their middle values, which reduces cardinality without changing the median.
    """
    if not _fits_one_task(df, group_cols, largest):
        bounds = materialize_lookup(
            _find_median_bounds(
                _with_bands(df, group_cols, value, id_cols), group_cols, value
            ),
            "median-brackets",
        )
        df = lookup(df, bounds, group_cols).withColumn(
            value, F.expr(f"least(greatest({value}, _low), _high)")
        )
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("group_size"), F.median(value).alias("median")
    )


def get_max_group_size(df: DataFrame, group_cols: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return df.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0


def rows_per_task(df: DataFrame) -> int:
    """Return the session's limit on the number of rows from one group that a single task may process."""
    return int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )


def _fits_one_task(
    df: DataFrame, group_cols: Sequence[str], largest: int | None
) -> bool:
    return (
        get_max_group_size(df, group_cols) if largest is None else largest
    ) <= rows_per_task(df)


def _with_bands(
    df: DataFrame, group_cols: Sequence[str], value: str, id_cols: Sequence[str]
) -> DataFrame:
    """Add ``_band`` and ``_salt`` for a single value column; see `_with_multi_column_bands`."""
    banded = _with_multi_column_bands(df, group_cols, [value], id_cols, df.count())
    return banded.selectExpr(*df.columns, "_bands[0] AS _band", "_salts[0] AS _salt")


def _with_multi_column_bands(
    df: DataFrame,
    group_cols: Sequence[str],
    values: Sequence[str],
    id_cols: Sequence[str],
    row_count: int,
) -> DataFrame:
    """Add ``_bands`` with one band per value column, and ``_salts`` to split bands that may still be skewed.

    Even-numbered bands lie between split points. Odd-numbered bands hold rows equal to a split point, which
    includes all frequent values. Those rows are ties and need no ordering, so they are salted across tasks.
    """
    rows_per_band = max(
        rows_per_task(df) // 2, row_count // _MAX_SPLIT_POINTS, _SAMPLES_PER_BAND
    )
    sample = df.filter(
        F.pmod(
            F.xxhash64(*group_cols, *id_cols), F.lit(rows_per_band // _SAMPLES_PER_BAND)
        )
        == 0
    )
    positions = [
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(value))
        for value in values
    ]
    split_cols = [
        F.when(pos % _SAMPLES_PER_BAND == 0, F.col(value)).alias(value)
        for value, pos in zip(values, positions)
    ]
    split_arrays = F.array(*[F.sort_array(F.collect_list(value)) for value in values])
    split_points = materialize_lookup(
        sample.select(*group_cols, *split_cols)
        .groupBy(*group_cols)
        .agg(split_arrays.alias("_cuts")),
        "rank-cuts",
    )
    max_splits = (
        split_points.agg(
            F.expr("max(array_max(transform(_cuts, own -> size(own))))")
        ).first()[0]
        or 0
    )

    # Binary search for the number of split points below each value, unrolled into one projection per step.
    search_specs = [
        (value, f"_cuts[{i}]", f"_passed_{i}") for i, value in enumerate(values)
    ]
    search_df = lookup(df, split_points, group_cols).withColumns(
        {index_col: F.lit(0) for *_, index_col in search_specs}
    )
    for step in [2**power for power in reversed(range(max_splits.bit_length()))]:
        index_updates = {
            index_col: F.expr(
                f"if(get({splits}, {index_col} + {step - 1}) < {value}, {index_col} + {step}, {index_col})"
            )
            for value, splits, index_col in search_specs
        }
        search_df = search_df.withColumns(index_updates)
    bands, salts = [], []
    for value, splits, index_col in search_specs:
        is_split_point = f"get({splits}, {index_col}) = {value}"
        bands.append(F.expr(f"2 * {index_col} + if({is_split_point}, 1, 0)"))
        salts.append(
            F.expr(
                f"if({is_split_point}, pmod(xxhash64({', '.join(id_cols)}), size({splits})), 0)"
            )
        )
    return search_df.select(
        *df.columns, F.array(*bands).alias("_bands"), F.array(*salts).alias("_salts")
    )


def _mean_rank(partition_cols: Sequence[str], value: str) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(value)
    return (F.rank().over(window) + F.count("*").over(window)) / 2


def _rank_in_one_window(
    df: DataFrame, group_cols: Sequence[str], value: str
) -> DataFrame:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked = df.withColumns(
        {**_rank_columns(group_cols, value), "group_size": F.count("*").over(window)}
    )
    totals = {
        name: aggregate.over(window)
        for name, aggregate in _group_aggregates(value).items()
    }
    return ranked.withColumns(
        {
            **totals,
            "rank": F.max("_distinct_so_far").over(window)
            - F.col("_distinct_so_far")
            + 1,
        }
    )


def _rank_in_bands(
    banded: DataFrame, group_cols: Sequence[str], value: str
) -> DataFrame:
    """Rank within each band, then add cumulative band offsets to get ranks within the group."""
    local_ranks = materialize(
        banded.withColumns(_rank_columns([*group_cols, "_band", "_salt"], value)).drop(
            "_salt"
        ),
        "rank-bands",
    )
    desc_window = Window.partitionBy(*group_cols).orderBy(F.desc("_band"))
    bands = _compute_band_totals(
        local_ranks, group_cols, F.max("_distinct_so_far").alias("_distinct")
    )
    offsets = bands.withColumn(
        "_distinct_from_here", F.sum("_distinct").over(desc_window)
    )
    ranked = lookup(
        local_ranks, materialize(offsets, "rank-offsets"), [*group_cols, "_band"]
    ).withColumns(
        {
            "rows_below": F.expr("rows_below + _rows_before"),
            "rows_tied": F.expr("if(_band % 2 = 1, _rows, rows_tied)"),
            "rank": F.expr("_distinct_from_here - _distinct_so_far + 1"),
        }
    )
    totals = ranked.groupBy(*group_cols).agg(
        *[aggregate.alias(name) for name, aggregate in _group_aggregates(value).items()]
    )
    return lookup(ranked, materialize_lookup(totals, "rank-totals"), group_cols)


def _find_median_bounds(
    banded: DataFrame, group_cols: Sequence[str], value: str
) -> DataFrame:
    """Return the ``_low`` and ``_high`` bounds of the bands containing each group's middle values."""
    bands = _compute_band_totals(
        banded, group_cols, F.min(value).alias("_low"), F.max(value).alias("_high")
    )
    bounds = zip(("_low", "_high"), _MEDIAN_POSITIONS)
    return bands.groupBy(*group_cols).agg(
        *[
            F.expr(f"max(if(_rows_before <= {pos}, {bound}, NULL)) AS {bound}")
            for bound, pos in bounds
        ]
    )


def _compute_band_totals(
    banded: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per band with its row count (``_rows``), offset (``_rows_before``) and ``group_size``."""
    window = Window.partitionBy(*group_cols)
    bands = banded.groupBy(*group_cols, "_band").agg(
        F.count("*").alias("_rows"), *extra_aggs
    )
    return bands.withColumns(
        {
            "_rows_before": F.sum("_rows").over(window.orderBy("_band"))
            - F.col("_rows"),
            "group_size": F.sum("_rows").over(window),
        }
    )


def _rank_columns(partition_cols: Sequence[str], value: str) -> dict[str, Column]:
    window = Window.partitionBy(*partition_cols).orderBy(value)
    rows_below = F.rank().over(window).cast("long") - 1
    return {
        "rows_below": rows_below,
        "rows_tied": F.count("*").over(window) - rows_below,
        "_distinct_so_far": F.dense_rank().over(window).cast("long"),
    }


def _group_aggregates(value: str) -> dict[str, Column]:
    """Return group-level aggregate expressions. They require ``rows_below``, ``rows_tied`` and ``group_size``."""
    lower, upper = _MEDIAN_POSITIONS
    return {
        "_lower_middle": F.expr(f"max(if(rows_below <= {lower}, {value}, NULL))"),
        "_upper_middle": F.expr(f"max(if(rows_below <= {upper}, {value}, NULL))"),
        "_total": F.sum(value),
        "_without_least": F.expr(f"sum(if(rows_below > 0, {value}, 0))"),
        "_without_greatest": F.expr(
            f"sum(if(rows_below + rows_tied < group_size, {value}, 0))"
        ),
    }
