"""Test the models against brute-force references and on holdout data."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.support.compare import run_sql
from tests.support.tables import (
    make_country,
    make_df,
    collect_by_key,
    get_values,
    collect_rows,
    make_series,
)
from yearbook.errors import ConvergenceError
from yearbook.operators.analytics.sql import VALUES
from yearbook.operators.models import (
    classification,
    clusters,
    forecasting,
    imputation,
    neighbours,
    profiles,
    queries,
    regression,
    sql,
)
from yearbook.operators.registry import RegistryEntry
from yearbook.panel import SERIES

STUDY_ENTRIES = [
    RegistryEntry("output", 2, "OUT", "target"),
    RegistryEntry("a", 2, "A", "feature"),
    RegistryEntry("b", 2, "B", "feature"),
]


def read_report(output_dir, name):
    return [
        json.loads(line)
        for path in Path(output_dir).glob(f"{name}/*/*.json")
        for line in path.open()
    ]


def root_mean_square(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def make_profiles(spark, points):
    rows = [
        {"country_code": f"C{i:03d}", "point": list(point), "is_complete": True}
        for i, point in enumerate(points)
    ]
    schema = "country_code STRING, point ARRAY<DOUBLE>, is_complete BOOLEAN"
    return profiles.Profiles(["output", "a"], make_df(spark, schema, rows))


@pytest.fixture(scope="module")
def study_values(study_dir):
    return run_sql(sql.STUDY_VALUES, study_dir).to_pandas()


@pytest.fixture(scope="module")
def aliases(study_values):
    return list(
        study_values.sort_values(
            ["role", "alias"], ascending=[False, True]
        ).alias.unique()
    )


@pytest.fixture(scope="module")
def points(study_dir, aliases):
    scores = run_sql(sql.COUNTRY_PROFILES, study_dir).to_pandas()
    return scores.pivot(index="country_code", columns="alias", values="z_score")[
        aliases
    ].dropna()


@pytest.fixture(scope="module")
def cases(study_values, aliases):
    wide_pdf = study_values.pivot(
        index=["country_code", "year"], columns="alias", values="value"
    )
    wide_pdf = wide_pdf.dropna(subset=aliases[1:]).assign(intercept=1.0)
    return wide_pdf[["intercept", *aliases[1:]]], np.log(
        wide_pdf[aliases[0]].where(wide_pdf[aliases[0]] > 0)
    )


def assert_nearest_neighbors(result_df, points: pd.DataFrame):
    peers = collect_by_key(result_df, "country_code", "position")
    assert len(peers) == len(points) * min(5, len(points) - 1)
    for code, point in points.iterrows():
        distances = np.sqrt(((points.drop(code) - point) ** 2).sum(axis=1))
        for position, (distance, peer) in enumerate(
            sorted(zip(distances, distances.index))[:5], 1
        ):
            assert get_values(peers[code, position], "peer_code", "distance") == (
                peer,
                pytest.approx(distance),
            )


def test_similar_countries_match_exact_nearest_neighbors(spark, study_dir, points):
    assert_nearest_neighbors(queries.similar_countries(spark, study_dir), points)


def test_nearest_neighbors_are_exact_across_cells_with_duplicates_and_outliers(spark):
    coordinates = np.vstack(
        [
            np.random.default_rng(3).integers(0, 30, (60, 2)),
            [[7, 7]] * 30,
            [[900, -900]],
        ]
    )
    result_df = neighbours.find_similar_countries(
        make_profiles(spark, coordinates.astype(float)), cell_size=30
    )
    assert_nearest_neighbors(
        result_df,
        pd.DataFrame(coordinates, [f"C{i:03d}" for i in range(len(coordinates))]),
    )


def test_salting_hot_cell_splits_queries_and_replicates_candidates(spark):
    candidates_df = spark.range(3).selectExpr(
        "string(id) AS country_code", "'hub' AS cell", "true AS is_resident"
    )
    queries_df = spark.range(1000).selectExpr(
        "string(id) AS country_code", "'hub' AS cell", "true AS is_query"
    )
    counts_by_salt = (
        neighbours._salt_cell_queries(candidates_df, queries_df, 100)
        .toPandas()
        .groupby("shift")
        .count()
    )
    assert (
        set(counts_by_salt.is_resident) == {3}
        and counts_by_salt.is_query.sum() == 1000
        and counts_by_salt.is_query.max() < 150
    )


def test_development_index_matches_first_principal_component(
    spark, study_dir, points, tmp_path
):
    scores = (
        queries.development_index(spark, study_dir, tmp_path)
        .toPandas()
        .set_index("country_code")
        .sort_index()
    )
    centered = (points - points.mean()).to_numpy()
    _, singular_values, components = np.linalg.svd(centered, full_matrices=False)
    loadings = components[0] * np.sign(components[0, 0])
    assert scores.index_value.to_numpy() == pytest.approx(centered @ loadings, abs=1e-8)
    assert scores.explained_share.to_numpy() == pytest.approx(
        singular_values[0] ** 2 / (singular_values**2).sum()
    )
    reported_loadings = {
        row["alias"]: row["loading"] for row in read_report(tmp_path, "index_loadings")
    }
    assert reported_loadings == pytest.approx(dict(zip(points.columns, loadings)))


def k_means_cost(points, rng):
    centroids = rng.choice(points, 4, replace=False)
    for _ in range(100):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return squared_distances.min(axis=1).sum()


def assert_good_clusters(result_df, points: np.ndarray):
    assignments = result_df.toPandas().sort_values("country_code")
    labels = assignments.cluster.to_numpy() - 1
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert list(assignments.cluster_size) == list(np.bincount(labels)[labels])
    assert assignments.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(labels)), labels], abs=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    rng = np.random.default_rng(4)
    assert (assignments.distance**2).sum() <= 1.05 * min(
        k_means_cost(points, rng) for _ in range(20)
    ) + 1e-9


def test_cluster_quality_matches_k_means_with_restarts(
    spark, study_dir, points, tmp_path
):
    assert_good_clusters(
        queries.country_clusters(spark, study_dir, tmp_path), points.to_numpy()
    )
    assert len(read_report(tmp_path, "cluster_centres")) == 4 * points.shape[1]


def test_clustering_large_input_is_accurate_and_independent_of_partitioning(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    blobs = np.vstack(
        [
            rng.normal(size=(2990, 2)) + 3 * rng.integers(0, 2, (2990, 2)),
            [[90.0, 90.0]] * 10,
        ]
    )
    input_profiles = make_profiles(spark, blobs)
    assignments_df = clusters.cluster_countries(input_profiles)[0]
    assert_good_clusters(
        assignments_df, blobs[np.argsort([f"C{i:03d}" for i in range(len(blobs))])]
    )

    repartitioned_df = input_profiles.complete().repartition(7)
    monkeypatch.setattr(profiles.Profiles, "complete", lambda _: repartitioned_df)
    rerun_df = clusters.cluster_countries(input_profiles)[0]
    assert set(collect_by_key(rerun_df, "country_code", "cluster")) == set(
        collect_by_key(assignments_df, "country_code", "cluster")
    )


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clusters, "_MAX_PASSES", 1)
    with pytest.raises(ConvergenceError):
        clusters.cluster_countries(
            make_profiles(spark, [[0.0, 0.0], [1.0, 1.0]]), clusters=1
        )


def test_identical_points_share_cluster_and_yield_empty_development_index(spark):
    assignments_df, _ = clusters.cluster_countries(
        make_profiles(spark, [[0.1, 0.0]] * 3 + [[-0.3, 1.0]])
    )
    assert sorted(
        get_values(row, "cluster", "cluster_size")
        for row in collect_rows(assignments_df)
    ) == [(1, 1), *[(2, 3)] * 3]
    assert profiles.compute_development_index(make_profiles(spark, [[0.1, 0.0]] * 3))[
        0
    ].isEmpty()


def test_income_classifier_beats_majority_class_baseline(spark, study_dir, tmp_path):
    predictions = queries.classify_income_level(spark, study_dir, tmp_path).toPandas()
    labeled = predictions.dropna(subset="stated_level")
    accuracy = (labeled.predicted_level == labeled.stated_level).mean()
    assert 1 - accuracy <= 0.7 * (
        1 - labeled.stated_level.value_counts(normalize=True).max()
    )
    assert predictions.confidence.between(0, 1).all() and set(
        predictions.predicted_level
    ) <= set(labeled.stated_level)
    assert read_report(tmp_path, "income_accuracy")[0]["accuracy"] == pytest.approx(
        accuracy
    )


def test_income_prediction_excludes_own_label(spark):
    countries_df = make_df(
        spark,
        "dim_country",
        [make_country("C000", income_level_name="High"), make_country("C001")],
    )
    result_df = classification.classify_income_level(
        make_profiles(spark, [[1.0, 1.0], [None, 0.0]]), countries_df
    )
    assert set(
        collect_by_key(result_df, "country_code", "predicted_level", "confidence")
    ) == {
        ("C000", None, None),
        ("C001", "High", 1.0),
    }


def test_regression_matches_least_squares(spark, study_dir, cases):
    design = cases[0][cases[1].notna()]
    target = cases[1].dropna()
    coefficients, (rss,), *_ = np.linalg.lstsq(design, target)
    standard_errors = np.sqrt(
        np.diag(np.linalg.inv(design.T @ design)) * rss / np.subtract(*design.shape)
    )
    terms = queries.target_regression(spark, study_dir).toPandas()
    assert list(terms.term) == ["(intercept)", *design.columns[1:]] and set(
        terms.sample_size
    ) == {len(target)}
    assert terms.coefficient.to_numpy() == pytest.approx(coefficients, rel=1e-8)
    assert terms.standard_error.to_numpy() == pytest.approx(standard_errors, rel=1e-8)
    assert terms.r_squared.to_numpy() == pytest.approx(
        1 - rss / target.var(ddof=0) / len(target)
    )


def make_study_facts(spark, transform=lambda row: row):
    rng = np.random.default_rng(6)
    series_keys = [
        (entry.indicator_code, f"AA{letter}")
        for entry in STUDY_ENTRIES
        for letter in "ABCDEF"
    ]
    rows = [
        row
        for key in series_keys
        for row in make_series(*key, 2000, 50 + rng.normal(size=14).cumsum())
    ]
    return make_df(spark, "fact_observation", map(transform, rows))


def test_regression_returns_nulls_for_collinear_features(spark):
    facts_df = make_study_facts(
        spark,
        lambda row: (
            row if row["indicator_code"] == "OUT" else row | {"value": row["year"] / 7}
        ),
    )
    terms = collect_rows(regression.fit_target_regression(facts_df, STUDY_ENTRIES))
    assert {
        get_values(term, "coefficient", "r_squared", "sample_size") for term in terms
    } == {(None, None, 84)}


def test_nowcast_beats_pooled_ols_on_holdout_years(spark, study_dir, cases, tmp_path):
    nowcasts = (
        queries.target_nowcast(spark, study_dir, tmp_path)
        .toPandas()
        .set_index(["country_code", "year"])
    )
    design, target = cases
    is_held_out = (
        design.index.get_level_values("year")
        >= nowcasts.index.get_level_values("year").min()
    )
    assert (
        set(nowcasts.index) == set(design.index[is_held_out])
        and (nowcasts.predicted > 0).all()
    )
    train_mask = ~is_held_out & target.notna()
    baseline = (
        design[is_held_out] @ np.linalg.lstsq(design[train_mask], target[train_mask])[0]
    )
    errors = [
        root_mean_square((predicted - target).dropna())
        for predicted in (np.log(nowcasts.predicted), baseline)
    ]
    assert errors[0] <= errors[1]
    assert get_values(
        read_report(tmp_path, "nowcast_error")[0], "log_error", "baseline_log_error"
    ) == pytest.approx(errors)


def test_forecast_beats_last_value_baseline(spark, study_dir, tmp_path):
    forecasts = queries.forecast_series(spark, study_dir, tmp_path).toPandas()
    history_sql = f"""
        SELECT {", ".join(SERIES)}, count(*) AS points, arg_max(value, year) AS last_value,
               if(min(value) < max(value), stddev_pop(value), NULL) AS deviation
        FROM ({VALUES}) WHERE year < {forecasts.year.min()} GROUP BY ALL HAVING points >= 8
    """
    joined = forecasts.merge(
        run_sql(history_sql, study_dir).to_pandas(), "outer", SERIES
    )
    assert (joined.history_count == joined.points).all() and np.isfinite(
        joined.forecast
    ).all()
    assert (joined.forecast == joined.last_value)[joined.deviation.isna()].all()
    errors = [
        ((predicted - joined.actual).abs() / joined.deviation).mean()
        for predicted in (joined.forecast, joined.last_value)
    ]
    assert errors[0] <= errors[1]
    assert get_values(
        read_report(tmp_path, "forecast_error")[0],
        "scaled_error",
        "baseline_scaled_error",
    ) == pytest.approx(errors)


def test_imputation_beats_series_mean_on_masked_values(
    spark, study_dir, study_values, tmp_path
):
    panel = (
        queries.impute_panel(spark, study_dir, tmp_path)
        .toPandas()
        .set_index(["country_code", "alias", "year"])
    )
    assert (
        len(panel) == np.prod(panel.index.levshape)
        and np.isfinite(panel.estimate).all()
    )
    joined = study_values.join(panel, ["country_code", "alias", "year"], "inner")
    is_masked = (
        joined.year + joined.alias.str.len() + joined.country_code.str[-1].map(ord)
    ) % 10 == 0
    assert (joined.kind == np.where(is_masked, "hidden", "observed")).all() and (
        joined.actual == joined.value
    ).all()
    assert (joined.estimate == joined.value)[~is_masked].all() and (
        panel.kind == "missing"
    ).sum() == len(panel) - len(joined)

    observed = joined.value.mask(is_masked)
    series_mean = observed.groupby([joined.country_code, joined.alias]).transform(
        "mean"
    )
    scale = observed.groupby(joined.alias).transform("std", ddof=0)
    eval_mask = is_masked & series_mean.notna()
    errors = [
        root_mean_square(((predicted - joined.value) / scale)[eval_mask])
        for predicted in (joined.estimate, series_mean)
    ]
    assert errors[0] <= 0.8 * errors[1]
    assert read_report(tmp_path, "imputation_error")[0][
        "scaled_error"
    ] == pytest.approx(errors[0])


def is_hidden(row):
    alias = next(
        entry.alias
        for entry in STUDY_ENTRIES
        if entry.indicator_code == row["indicator_code"]
    )
    return (row["year"] + len(alias) + ord(row["country_code"][-1])) % 10 == 0


@pytest.mark.parametrize(
    ("model", "column", "is_held_out"),
    [
        (
            lambda facts_df: regression.nowcast_target(facts_df, STUDY_ENTRIES, 2013),
            "predicted",
            lambda row: row["year"] > 2010 and row["indicator_code"] == "OUT",
        ),
        (
            lambda facts_df: forecasting.forecast_series(facts_df, 2010),
            "forecast",
            lambda row: row["year"] > 2010,
        ),
        (
            lambda facts_df: imputation.impute_panel(
                facts_df, STUDY_ENTRIES, range(2000, 2014)
            ),
            "estimate",
            is_hidden,
        ),
    ],
    ids=["nowcast", "forecast", "imputation"],
)
def test_holdout_values_do_not_leak_into_predictions(spark, model, column, is_held_out):
    perturbed_df = make_study_facts(
        spark, lambda row: row | {"value": 1e6} if is_held_out(row) else row
    )
    before, after = (
        sorted(row[column] for row in collect_rows(model(facts_df)))
        for facts_df in (make_study_facts(spark), perturbed_df)
    )
    assert before and after == pytest.approx(before, rel=1e-12)
