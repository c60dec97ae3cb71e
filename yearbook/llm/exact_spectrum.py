"""Compute leading eigenpairs of a positive semi-definite integer matrix from its exact characteristic polynomial.

Arithmetic is exact until the last step, so the rank and eigenvalue order are guaranteed, and small eigenvalues
are as accurate as large ones. Spark parallelizes the work over primes and then over eigenpairs:

1. Reduce the matrix to Hessenberg form modulo each prime and compute its polynomial by recurrence (Cohen, "A Course
   in Computational Algebraic Number Theory", 2.2.9). Combine the results with the Chinese remainder theorem.
2. Isolate each root by bisection. All roots are real, so Descartes' rule of signs counts them exactly.
3. Shift the matrix by a root, making it nearly singular, and find its null space by high-precision inverse iteration.
"""

import math
from collections.abc import Iterator, Sequence
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from yearbook.llm.tasks import broadcast_model
from yearbook.plans.tasks import ColumnBatch, map_batches
from yearbook.sources.local import create_local_df

# Ensures that the product of two residues fits in a 64-bit integer.
_PRIME_UPPER_BOUND = 2**31
# Precision of root isolation, in bits. Closer roots are treated as one repeated root.
_ROOT_BITS = 128
_GUARD_DIGITS = 90
_ITERATIONS = 3


class Root(NamedTuple):
    """An isolated root: a tight lower bound, the number of greater roots and its multiplicity."""

    lower: Fraction
    greater: int
    multiplicity: int


def leading_eigenpairs(
    spark: SparkSession, matrix: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` of the largest non-zero eigenvalues, and their unit eigenvectors as rows.

    ``matrix`` must contain Python integers. Repeated eigenvalues get an orthonormal basis of their eigenspace.
    The largest-magnitude entry of each eigenvector is positive.
    """
    broadcast_matrix = broadcast_model(spark, matrix)
    primes = create_local_df(spark, zip(select_primes(matrix)), "prime BIGINT")
    residues = map_batches(
        primes,
        _compute_residues,
        "prime BIGINT, residues ARRAY<BIGINT>",
        broadcast_matrix,
    ).collect()
    polynomial = solve_chinese_remainder(*zip(*residues))
    while polynomial[-1] == 0:
        polynomial.pop()
    indices = create_local_df(
        spark, zip(range(min(count, len(polynomial) - 1))), "place INT"
    )
    solved = map_batches(
        indices,
        _solve_eigenpairs,
        "place BIGINT, value DOUBLE, vector ARRAY<DOUBLE>",
        broadcast_matrix,
        polynomial,
        count,
    )
    eigenpairs = sorted(solved.collect())
    broadcast_matrix.destroy()
    vectors = np.array([pair.vector for pair in eigenpairs]).reshape(
        len(eigenpairs), len(matrix)
    )
    return np.array([pair.value for pair in eigenpairs]), vectors


def select_primes(matrix: np.ndarray) -> list[int]:
    """Select primes whose product exceeds twice the magnitude of any characteristic polynomial coefficient.

    The magnitudes sum to det(I + matrix), which Hadamard's inequality bounds by the product of the diagonal entries.
    """
    bound = 2 * math.prod(1 + entry for entry in matrix.diagonal())
    product = 1
    primes = []
    divisors = np.arange(3, math.isqrt(_PRIME_UPPER_BOUND) + 1, 2)
    candidates = iter(range(_PRIME_UPPER_BOUND - 1, 0, -2))
    while product <= bound:
        primes.append(
            next(candidate for candidate in candidates if (candidate % divisors).all())
        )
        product *= primes[-1]
    return primes


def characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Return the coefficients of det(x I - matrix) modulo ``prime``, in descending order of degree."""
    hessenberg = _reduce_to_hessenberg((matrix % prime).astype(np.int64), prime)
    size = len(matrix)
    # Row k holds the polynomial of the leading k x k submatrix, in ascending order of degree.
    minors = np.eye(size + 1, dtype=np.int64)
    subdiagonal_products = np.ones(size, np.int64)
    for k in range(size):
        subdiagonal_products[:k] = (
            subdiagonal_products[:k] * hessenberg[k, k - 1] % prime
        )
        weights = subdiagonal_products[: k + 1] * hessenberg[: k + 1, k] % prime
        expansion = (weights[:, None] * minors[: k + 1] % prime).sum(axis=0)
        minors[k + 1] = (np.roll(minors[k], 1) - expansion) % prime
    return minors[size, ::-1]


def solve_chinese_remainder(
    primes: Sequence[int], residues: Sequence[Sequence[int]]
) -> list[int]:
    """Reconstruct the smallest-magnitude integers from one row of residues per prime."""
    modulus = math.prod(primes)
    basis = [modulus // prime * pow(modulus // prime, -1, prime) for prime in primes]
    totals = np.array(basis, object) @ np.array(residues, object)
    return list((totals + modulus // 2) % modulus - modulus // 2)


def isolate_root(polynomial: Sequence[int], index: int) -> Root:
    """Isolate the root at ``index`` (zero-based, descending) of a monic integer polynomial with only positive roots."""
    low = Fraction(0)
    high = Fraction(-polynomial[1])
    n_above_low = len(polynomial) - 1
    n_above_high = 0
    while (high - low) * 2**_ROOT_BITS > low:
        mid = (low + high) / 2
        shifted = _taylor_coefficients(polynomial, mid)
        if n_above_low - n_above_high == 1:
            # With a single root in the interval, the sign at the midpoint determines which half contains it.
            n_above_mid = (
                n_above_low if next(shifted) * (-1) ** n_above_low > 0 else n_above_high
            )
        else:
            n_above_mid = sum(
                a != b for a, b in pairwise(value > 0 for value in shifted if value)
            )
        if n_above_mid > index:
            low, n_above_low = mid, n_above_mid
        else:
            high, n_above_high = mid, n_above_mid
    return Root(low, n_above_high, n_above_low - n_above_high)


def null_space(matrix: np.ndarray, root: Fraction, n_vectors: int) -> np.ndarray:
    """Return ``n_vectors`` orthonormal eigenvectors, as rows, for the eigenvalue just above ``root``."""
    with localcontext(
        prec=_GUARD_DIGITS + int(matrix.trace() / root).bit_length() // 3
    ):
        to_decimal = np.frompyfunc(Decimal, 1, 1)
        shifted = to_decimal(matrix) - np.eye(len(matrix), dtype=object) * (
            Decimal(root.numerator) / root.denominator
        )
        lu, permutation = _lu_factorize(shifted)
        vectors = to_decimal(
            np.random.default_rng(0).normal(size=(n_vectors, len(matrix)))
        )
        for _ in range(_ITERATIONS):
            for index, vector in enumerate(vectors):
                vector[:] = _lu_solve(lu, vector[permutation])
                vector -= vectors[:index].T @ (vectors[:index] @ vector)
                vector /= (vector @ vector).sqrt().copy_sign(max(vector, key=abs))
        return vectors.astype(float)


def _compute_residues(
    batches: Iterator[pa.RecordBatch], matrix: Broadcast
) -> Iterator[ColumnBatch]:
    for prime in (prime for batch in batches for prime in batch["prime"].to_pylist()):
        yield {
            "prime": [prime],
            "residues": [characteristic_polynomial_mod(matrix.value, prime).tolist()],
        }


def _solve_eigenpairs(
    batches: Iterator[pa.RecordBatch], matrix: Broadcast, polynomial: list, count: int
) -> Iterator[ColumnBatch]:
    """Yield the eigenpairs for the root indices in ``batches``.

    All eigenvectors of a repeated root are computed together at its first index, so that they are orthogonal.
    """
    for index in (index for batch in batches for index in batch["place"].to_pylist()):
        root = isolate_root(polynomial, index)
        if root.greater == index:
            n_vectors = min(root.multiplicity, count - index)
            vectors = null_space(matrix.value, root.lower, n_vectors).tolist()
            yield {
                "place": np.arange(index, index + n_vectors),
                "value": [float(root.lower)] * n_vectors,
                "vector": vectors,
            }


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Reduce to upper Hessenberg form in place, pairing each row operation with its inverse column operation."""
    for column in range(len(matrix) - 2):
        row = column + 1
        trailing = slice(column + 2, None)
        if len(pivots := row + np.flatnonzero(matrix[row:, column])):
            matrix[[row, pivots[0]]] = matrix[[pivots[0], row]]
            matrix[:, [row, pivots[0]]] = matrix[:, [pivots[0], row]]
            factors = (
                matrix[trailing, column]
                * pow(int(matrix[row, column]), -1, prime)
                % prime
            )
            matrix[trailing] = (
                matrix[trailing] - factors[:, None] * matrix[row]
            ) % prime
            matrix[:, row] = (
                matrix[:, row] + (matrix[:, trailing] * factors % prime).sum(axis=1)
            ) % prime
    return matrix


def _taylor_coefficients(polynomial: Sequence[int], point: Fraction) -> Iterator[int]:
    """Yield positively scaled Taylor coefficients at ``point``, whose denominator must be a power of two."""
    bits = point.denominator.bit_length() - 1
    remaining = [
        coefficient << bits * index for index, coefficient in enumerate(polynomial)
    ]
    while remaining:
        remaining = list(
            accumulate(
                remaining, lambda acc, coefficient: acc * point.numerator + coefficient
            )
        )
        yield remaining.pop()


def _lu_factorize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """LU-factorize in place with partial pivoting, returning the packed factors and the row permutation."""
    permutation = np.arange(len(matrix))
    for step in range(len(matrix) - 1):
        pivot = step + np.argmax(abs(matrix[step:, step]))
        trailing = slice(step + 1, None)
        matrix[[step, pivot]], permutation[[step, pivot]] = (
            matrix[[pivot, step]],
            permutation[[pivot, step]],
        )
        matrix[trailing, step] /= matrix[step, step]
        matrix[trailing, trailing] -= np.outer(
            matrix[trailing, step], matrix[step, trailing]
        )
    return matrix, permutation


def _lu_solve(lu: np.ndarray, vector: np.ndarray) -> np.ndarray:
    for row in range(len(vector)):
        vector[row] -= lu[row, :row] @ vector[:row]
    for row in reversed(range(len(vector))):
        vector[row] = (vector[row] - lu[row, row + 1 :] @ vector[row + 1 :]) / lu[
            row, row
        ]
    return vector
