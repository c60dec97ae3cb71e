"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Embeddings are first quantized to integers. Their sums and products are then exact, so the fitted model is independent
of partitioning, row order and the vectors' distance from the origin. Only O(d**2) sums leave the executors, where
d is the dimension. `exact_spectrum` computes the components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.errors import LimitError
from yearbook.functions.documents import evaluate_once
from yearbook.llm.exact_spectrum import leading_eigenpairs
from yearbook.llm.tasks import configure_arrow_batch_size
from yearbook.plans.scratch import workspace
from yearbook.plans.tasks import ColumnBatch, map_batches, to_lists

# Limits the size of the scatter matrix, which is collected and broadcast.
MAX_DIMENSIONS = 1024

# The difference of two elements below this magnitude fits in a 64-bit integer.
_MAX_ENTRY = 2.0**61
# With this many rows per batch, sums of limb products are exactly representable as doubles.
_LIMB_BITS, _ROWS_AT_ONCE = 16, 2**16
# Arbitrary-precision sums are shuffled as digits of this bit width, so summing over two billion tasks cannot overflow.
_DIGIT_BITS = 32


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted to ``count`` distinct vectors with per-dimension totals ``sums``.

    The rows of ``components`` are unit vectors, sorted by descending ``variances``. ``identity_error`` is the maximum
    absolute difference between the identity matrix and the covariance of the training vectors after `whiten`.
    """

    count: int
    sums: list[int]
    total_variance: float
    variances: np.ndarray
    components: np.ndarray
    identity_error: float = 0.0

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return (self.variances / self.total_variance).tolist()

    def whiten(self, vector: Column | str) -> Column:
        """Whiten a vector produced by `quantize`, preserving nulls. Dimensions beyond the model's are ignored."""

        def whiten_vectors(vectors: pa.Array) -> pa.Array:
            return to_lists(self.project(vectors))

        return F.when(
            F.isnotnull(vector), F.arrow_udf(whiten_vectors, "ARRAY<DOUBLE>")(vector)
        )

    def deviation(self, vector: Column | str) -> Column:
        """Return the exact squared distance from the mean times ``count`` squared, or null on BIGINT overflow."""
        if not self.count:
            return F.lit(None).cast("long")

        def squared_deviation(element: Column, mean: Column) -> Column:
            scaled_diff = F.try_multiply(
                F.coalesce(element, F.lit(0)) - mean[0], F.lit(self.count).cast("long")
            )
            return F.try_multiply(*[F.try_subtract(scaled_diff, mean[1])] * 2)

        means = F.from_json(
            F.lit(str([[*divmod(total, self.count)] for total in self.sums])),
            "array<array<bigint>>",
        )
        return F.aggregate(
            F.zip_with(vector, means, squared_deviation),
            F.lit(0).cast("long"),
            F.try_add,
        )

    def project(self, vectors: pa.Array) -> np.ndarray:
        """Whiten vectors within a task, subtracting the integer part of the mean before any floating-point rounding."""
        mean_floor, remainder = (
            np.array([divmod(total, self.count) for total in self.sums], np.int64)
            .reshape(-1, 2)
            .T
        )
        centred = (
            _pad_vectors(vectors, len(self.sums)) - mean_floor
        ) - remainder / self.count
        return centred @ self.components.T / np.sqrt(self.variances)


def quantize(embedding: Column | str, scale: float = 64, offset: int = 0) -> Column:
    """Quantize an embedding by mapping each element x to floor(scale * x) + offset.

    Returns null if the embedding is null, or if any element is null, non-finite, or at least 2**61 in magnitude
    after scaling.
    """

    def apply_scale(element: Column) -> Column:
        return element.cast("double") * scale

    is_valid = F.forall(embedding, lambda x: F.abs(apply_scale(x)) < _MAX_ENTRY)
    return F.when(
        is_valid, F.transform(embedding, lambda x: F.floor(apply_scale(x)) + offset)
    )


def fit_whitening(df: DataFrame, vector: Column | str, n_components: int) -> Whitening:
    """Fit up to ``n_components`` to the distinct vectors produced by `quantize`, using the population covariance.

    Null vectors are ignored. Vectors are deduplicated so that a heavily repeated one doesn't become a component;
    duplicates are dropped within each partition before the single shuffle. Short and empty vectors are zero-padded.
    Zero-variance directions can't be whitened, so the number of components is limited by the covariance rank and
    is zero for empty input. Components with equal variance form an arbitrary orthonormal basis of their eigenspace.
    """
    spark = df.sparkSession
    configure_arrow_batch_size(spark)
    with workspace(spark, "whitening") as checkpoint:
        valid_df = evaluate_once(
            df.select(vector).toDF("given"), vector=F.col("given")
        ).filter("vector IS NOT NULL")
        distinct_df = checkpoint(valid_df.select("vector").distinct(), "vectors")
        count, width = distinct_df.agg(
            F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))
        ).first()
        if width > MAX_DIMENSIONS:
            raise LimitError(
                f"vectors of {width} dimensions are more than the {MAX_DIMENSIONS} that can be whitened"
            )
        sums, products = _compute_exact_moments(distinct_df, width)
        scatter = count * products - np.outer(sums, sums)
        scale = max(count, 1) ** 2
        eigenvalues, eigenvectors = leading_eigenpairs(spark, scatter, n_components)
        model_args = (
            count,
            list(sums),
            scatter.trace() / scale,
            eigenvalues / float(scale),
            eigenvectors,
        )
        return Whitening(
            *model_args,
            (
                _identity_error(distinct_df, Whitening(*model_args))
                if len(eigenvalues)
                else 0.0
            ),
        )


def _compute_exact_moments(
    vectors_df: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of the vectors and the sum of their outer products, as Python integers."""
    digits_df = map_batches(
        vectors_df, _sum_exact_moments, "place BIGINT, digits ARRAY<BIGINT>", width
    )
    totals = (
        digits_df.select("place", F.posexplode("digits"))
        .groupBy("place", "pos")
        .agg(F.sum("col"))
        .toArrow()
    )
    digit_indices, flat_indices, digit_sums = (
        column.to_numpy() for column in totals.columns
    )
    moments = np.zeros((width + 1) * width, object)
    np.add.at(
        moments,
        flat_indices,
        digit_sums.astype(object) << (_DIGIT_BITS * digit_indices).astype(object),
    )
    return moments[:width], moments[width:].reshape(width, width)


def _sum_exact_moments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[ColumnBatch]:
    moments = np.zeros((width + 1, width), object)
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_ONCE):
            moments += _compute_batch_moments(
                _pad_vectors(batch["vector"][start : start + _ROWS_AT_ONCE], width)
            )
    signs = np.sign(moments.ravel())
    magnitudes = abs(moments.ravel())
    digit_index = 0
    while magnitudes.any():
        yield {
            "place": [digit_index],
            "digits": [(signs * (magnitudes % 2**_DIGIT_BITS)).astype(np.int64)],
        }
        magnitudes = magnitudes >> _DIGIT_BITS
        digit_index = digit_index + 1


def _compute_batch_moments(vectors: np.ndarray) -> np.ndarray:
    """Return a row of per-dimension sums stacked above the sum of outer products.

    After subtracting the per-dimension minimum, most vectors need only one limb.
    """
    origin = vectors.min(axis=0)
    shifted = vectors - origin
    origin = origin.astype(object)
    shifts = range(0, max(int(shifted.max(initial=0)).bit_length(), 1), _LIMB_BITS)
    limbs = {
        shift: ((shifted >> shift) % 2**_LIMB_BITS).astype(float) for shift in shifts
    }

    def to_shifted_ints(values: np.ndarray, shift: int) -> np.ndarray:
        return values.astype(np.int64).astype(object) << shift

    sums = sum(
        to_shifted_ints(limb.sum(axis=0), shift) for shift, limb in limbs.items()
    )
    products = sum(
        to_shifted_ints(limbs[i].T @ limbs[j], i + j)
        for i, j in product(shifts, repeat=2)
    )
    totals = sums + len(vectors) * origin
    return np.vstack(
        [totals, products + np.outer(sums, origin) + np.outer(origin, totals)]
    )


def _identity_error(vectors_df: DataFrame, model: Whitening) -> float:
    n_components = len(model.variances)
    partial_sums_df = map_batches(
        vectors_df, _sum_whitened, "moments ARRAY<DOUBLE>", model
    ).select(F.posexplode("moments"))
    totals = (
        partial_sums_df.groupBy("pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
        .sort_by("pos")["total"]
        .to_numpy()
    )
    means = totals[:n_components] / model.count
    products = totals[n_components:].reshape(n_components, n_components) / model.count
    return float(abs(products - np.outer(means, means) - np.eye(n_components)).max())


def _sum_whitened(
    batches: Iterator[pa.RecordBatch], model: Whitening
) -> Iterator[ColumnBatch]:
    for batch in batches:
        whitened = model.project(batch["vector"])
        yield {
            "moments": [
                np.concatenate([whitened.sum(axis=0), (whitened.T @ whitened).ravel()])
            ]
        }


def _pad_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to a matrix, zero-padding or truncating each row to ``width``."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]
