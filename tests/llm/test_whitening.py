"""Test the exact eigensolver against integer arithmetic, and whitening against NumPy. All vectors are synthetic."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import count_rows, table
from yearbook.errors import LimitError
from yearbook.llm import exact_spectrum, queries
from yearbook.llm.tables import SCHEMAS, read_table
from yearbook.llm.whitening import fit_whitening, quantize

VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"
MATRIX_ENTRIES = st.integers(-2, 2) | st.integers(-(2**70), 2**70) | st.just(2**31 - 1)


def compute_characteristic_polynomial(matrix):
    """Compute the characteristic polynomial's coefficients using the Faddeev-LeVerrier algorithm."""
    coefficients, power = [1], np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * np.eye(len(matrix), dtype=object))
        coefficients.append(-power.trace() // step)
    return coefficients


def fit_whitening_model(spark, vectors, num_components=16, partitions=2):
    return fit_whitening(
        table(spark, VECTORS_SCHEMA, enumerate(vectors)).repartition(partitions),
        "vector",
        num_components,
    )


@settings(database=None, deadline=None)
@given(
    st.integers(1, 7).flatmap(
        lambda size: st.lists(
            st.lists(MATRIX_ENTRIES, min_size=size, max_size=size), min_size=1
        )
    )
)
def test_modular_characteristic_polynomial_is_exact(rows):
    matrix = np.array(rows, object).T @ np.array(rows, object)
    primes = exact_spectrum.select_primes(matrix)
    residues = [
        exact_spectrum.characteristic_polynomial_mod(matrix, prime).tolist()
        for prime in primes
    ]
    assert exact_spectrum.solve_chinese_remainder(
        primes, residues
    ) == compute_characteristic_polynomial(matrix)


@settings(database=None, deadline=None, max_examples=30)
@given(
    st.lists(st.sampled_from([1, 2, 3, 64, 10**30, 10**30 + 1]), min_size=1, max_size=6)
)
def test_isolates_close_and_repeated_roots(roots):
    polynomial = compute_characteristic_polynomial(np.diag(np.array(roots, object)))
    roots = sorted(roots, reverse=True)
    for index, root in enumerate(roots):
        lower_bound, num_greater, multiplicity = exact_spectrum.isolate_root(
            polynomial, index
        )
        assert 0 < root - lower_bound <= Fraction(root, 2**128)
        assert (num_greater, multiplicity) == (roots.index(root), roots.count(root))


def test_resolves_eigenvectors_when_eigenvalue_gap_is_below_double_precision(spark):
    rotation = np.array([[2, 3, 6], [3, -6, 2], [6, 2, -3]], object)
    matrix = rotation.T @ np.diag(np.array([10**25 + 1, 10**25, 1], object)) @ rotation
    eigenvalues, eigenvectors = exact_spectrum.leading_eigenpairs(spark, matrix, 3)
    assert eigenvalues.tolist() == [49e25, 49e25, 49]
    assert 7 * eigenvectors == pytest.approx(
        np.array([[2, 3, 6], [-3, 6, -2], [6, 2, -3]]), abs=1e-14
    )


def test_tied_components_are_orthonormal_and_zero_variance_components_are_dropped(
    spark,
):
    vectors = [
        [sign * 3 * (axis == i) for i in range(4)] + [9]
        for axis in range(4)
        for sign in (1, -1)
    ]
    for num_requested, num_expected in ((16, 4), (3, 3)):
        model = fit_whitening_model(spark, vectors, num_requested)
        assert (
            model.explained == pytest.approx([0.25] * num_expected)
            and model.identity_error < 1e-14
        )
        assert model.components @ model.components.T == pytest.approx(
            np.eye(num_expected), abs=1e-14
        )


def test_model_is_invariant_to_translation_duplicates_and_partitioning(spark):
    vectors = np.random.default_rng(0).integers(-(10**6), 10**6, (200, 5)) // [
        1,
        10,
        100,
        1000,
        10**5,
    ]
    baseline = fit_whitening_model(spark, vectors.tolist())
    shifted = fit_whitening_model(
        spark,
        (np.vstack([vectors[::-1], *[vectors[:1]] * 300]) - 2**60).tolist(),
        partitions=7,
    )
    assert shifted.count == 200 and shifted.sums == [
        total - 200 * 2**60 for total in baseline.sums
    ]
    assert (shifted.variances == baseline.variances).all() and (
        shifted.components == baseline.components
    ).all()
    assert baseline.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1], rel=1e-4
    )
    assert shifted.identity_error < 1e-9


def test_whitening_handles_edge_case_rows(spark, tmp_path):
    invalid_vectors = [None, [1.0, None], [math.nan, 0.0], [math.inf, 0.0], [1e38, 0.0]]
    rows = [
        *enumerate([*invalid_vectors, [], [2.0], [0.0, 1.0]]),
        *[(None, [2.0, 1.0])] * 2,
    ]
    embeddings_df = table(
        spark,
        "vec_id BIGINT, embedding ARRAY<FLOAT>",
        rows,
        clashing=["vector", "given"],
    )
    vector = quantize("embedding", scale=2)
    model = fit_whitening(embeddings_df, vector, 16)
    result_df = embeddings_df.select(
        "vec_id", model.deviation(vector), model.whiten(vector).cast("string")
    )
    whitened = {5: "[-1.0, -1.0]", 6: "[1.0, -1.0]", 7: "[-1.0, 1.0]"}
    assert count_rows(result_df) == {
        **{(vec_id, None, None): 1 for vec_id in range(len(invalid_vectors))},
        **{(vec_id, 80, coordinates): 1 for vec_id, coordinates in whitened.items()},
        (None, 80, "[1.0, 1.0]"): 2,
    }
    overflow_df = table(spark, VECTORS_SCHEMA, [(1, [2**60]), (2, [-(2**60)])])
    assert count_rows(
        overflow_df.select(fit_whitening(overflow_df, "vector", 1).deviation("vector"))
    ) == {(None,): 2}
    with pytest.raises(LimitError):
        fit_whitening_model(spark, [[0] * 5000])
    for name, degenerate_rows in {
        "none": [],
        "one": [(1, [1.0], 0), (2, [1.0], 0)],
    }.items():
        table(spark, SCHEMAS["embeddings"], degenerate_rows).write.parquet(
            f"{tmp_path}/{name}/embeddings.parquet"
        )
        assert queries.whitened_embeddings(spark, tmp_path / name).isEmpty()


def test_query_matches_numpy_reference(spark, data_dir):
    rows = sorted(
        read_table(spark, data_dir, "embeddings").dropna(subset="embedding").collect()
    )
    rows = [
        row
        for row in rows
        if all(entry is not None and math.isfinite(entry) for entry in row.embedding)
    ]
    vectors = (
        np.floor(64 * np.array([row.embedding for row in rows])).astype(np.int64)
        + 1_000_000
    )
    distinct = np.unique(vectors, axis=0)
    eigenvalues, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    whitened = (
        (vectors - distinct.mean(axis=0))
        @ eigenvectors[:, :16]
        / np.sqrt(eigenvalues[:16])
    )

    result = (
        queries.whitened_embeddings(spark, data_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(rows), 16)
        for name in result.column_names
    }
    assert (actual["vec_id"].T == [row.vec_id for row in rows]).all() and (
        actual["component"] == range(1, 17)
    ).all()
    assert (
        actual["deviation"].T
        == ((len(distinct) * vectors - distinct.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (actual["n"] == len(distinct)).all() and actual[
        "identity_error"
    ].max() < 1e-12
    assert np.allclose(
        actual["whitened"],
        whitened * np.sign((actual["whitened"] * whitened).sum(axis=0)),
        atol=1e-8,
    )
    assert np.allclose(
        actual["explained"], eigenvalues[:16] / eigenvalues.sum(), rtol=1e-12
    )
