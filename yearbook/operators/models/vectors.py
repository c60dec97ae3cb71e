"""Summary statistics and Spark SQL arithmetic for small vectors stored as arrays of doubles."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Moments:
    """Single-pass summary statistics for a vector column. Nulls are excluded pairwise; NaN means no data."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray
    varies: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, column: str, size: int, only_variances: bool = False
    ) -> Self:
        """Compute the means and population covariances, and flag non-constant entries."""
        entries = [f"{column}[{index}]" for index in range(size)]
        rows, columns = (
            np.diag_indices(size) if only_variances else np.triu_indices(size)
        )
        count, mean, covariance_values, varies = df.selectExpr(
            "count(*)",
            array_sql(f"avg({entry})" for entry in entries),
            array_sql(
                f"covar_pop({entries[i]}, {entries[j]})" for i, j in zip(rows, columns)
            ),
            array_sql(f"(min({entry}) < max({entry})) IS TRUE" for entry in entries),
        ).first()
        covariance = np.zeros((size, size))
        covariance[rows, columns] = covariance[columns, rows] = np.array(
            covariance_values, float
        )
        return cls(count, np.array(mean, float), covariance, np.array(varies))

    @property
    def deviation(self) -> np.ndarray:
        """The population standard deviation of each entry."""
        return np.sqrt(np.diag(self.covariance))

    @property
    def unit_scale(self) -> np.ndarray:
        """The factors that scale each entry to unit variance; zero for constant entries."""
        return np.divide(
            1,
            self.deviation,
            out=np.zeros(len(self.mean)),
            where=self.varies & (self.deviation > 0),
        )


def double_sql(number: float) -> str:
    """Format a number as a Spark SQL double without losing precision."""
    return f"double('{float(number)!r}')"


def array_sql(expressions: Iterable[str]) -> str:
    """Return Spark SQL for an array of the given expressions."""
    return f"array({', '.join(expressions)})"


def projection_sql(
    column: str, centre: Sequence[float], weights: Sequence[float]
) -> str:
    """Return Spark SQL for the dot product of a centred vector and ``weights``. Zero-weight entries may be null."""
    terms = [
        f"({column}[{index}] - {double_sql(offset)}) * {double_sql(weight)}"
        for index, (offset, weight) in enumerate(zip(centre, weights))
        if weight != 0
    ]
    return f"({' + '.join(terms) or '0D'})"


def squared_distance_sql(column: str, centre: Sequence[float]) -> str:
    """Return Spark SQL for a vector's squared Euclidean distance from ``centre``."""
    diffs = [
        f"({column}[{index}] - {double_sql(offset)})"
        for index, offset in enumerate(centre)
    ]
    return f"({' + '.join(f'{diff} * {diff}' for diff in diffs)})"
