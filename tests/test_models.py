"""Test clustering and regression models against NumPy reference implementations and holdout data."""

import logging

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from milepost.cli import main
from milepost.operators import least_squares
from milepost.operators.clustering import fit_clusters
from milepost.operators.least_squares import fit_least_squares
from milepost.plans.customers.preparation import read_valid_customers
from milepost.plans.customers.preparation_sql import VALID_CUSTOMERS
from milepost.plans.customers.satisfaction import (
    ATTRIBUTES,
    MEMBERSHIPS,
    SCORE,
    satisfaction_regression,
)
from milepost.plans.customers.scoring import (
    app_adoption_propensity,
    churn_risk_scores,
    score_customers,
)
from milepost.plans.customers.segmentation import (
    CLUSTER_FEATURES,
    cluster_profile,
    customer_segmentation,
    label_customer_export,
)
from milepost.plans.customers.segmentation_sql import (
    BANDS_AND_SEGMENTS,
    SEGMENTS_OF_EXPORT,
)
from milepost.schemas import CUSTOMER_NUMERIC_COLUMNS
from tests.comparing import (
    assert_matches_sql,
    create_dataframe,
    run_sql,
    collect_tuples,
)


def read_valid_customer_values(data_dir: str) -> pd.DataFrame:
    valid_pdf = run_sql(VALID_CUSTOMERS, data_dir).to_pandas().set_index("cliente_id")
    return valid_pdf.astype(dict.fromkeys(CUSTOMER_NUMERIC_COLUMNS, float))


def standardise(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    return (values - reference.mean(0)) / np.where(
        np.ptp(reference, 0) > 0, reference.std(0), np.inf
    )


def compute_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(2)


def compute_best_kmeans_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = rng.choice(points, 1)
        while len(centroids) < 3:
            squared_distances = compute_squared_distances(points, centroids).min(1)
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=squared_distances / squared_distances.sum()),
                ]
            )
        for _ in range(60):
            assignments = compute_squared_distances(points, centroids).argmin(1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(compute_squared_distances(points, centroids).min(1).sum())
    return min(costs)


def assert_near_optimal_clusters(
    values: np.ndarray, assignments: np.ndarray, numbered_by: int
) -> None:
    points = standardise(values, values)
    centroids = np.array(
        [points[assignments == cluster].mean(0) for cluster in range(3)]
    )
    assert list(centroids[:, numbered_by]) == sorted(centroids[:, numbered_by])
    assert (
        compute_squared_distances(points, centroids).argmin(1) == assignments
    ).mean() >= 0.98
    assert (
        (points - centroids[assignments]) ** 2
    ).sum() <= 1.05 * compute_best_kmeans_cost(points)


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_segmentation_labels_all_customers_and_writes_profiles(
    spark, larger_data, tmp_path
):
    labelled_df = customer_segmentation(spark, larger_data, str(tmp_path))
    assert_matches_sql(labelled_df.drop("cluster"), BANDS_AND_SEGMENTS, larger_data)
    features_pdf = read_valid_customer_values(larger_data)[
        list(CLUSTER_FEATURES)
    ].dropna()
    assignments = labelled_df.toPandas().set_index("cliente_id")["cluster"].dropna()
    assert set(assignments.index) == set(features_pdf.index)
    assert_near_optimal_clusters(
        features_pdf.to_numpy(),
        assignments[features_pdf.index].to_numpy(int),
        numbered_by=1,
    )
    assert len(list(tmp_path.glob("*_profile/_SUCCESS"))) == 4


def test_cluster_profile_centroids_reproduce_cluster_sizes(spark, larger_data):
    profile = np.array(sorted(collect_tuples(cluster_profile(spark, larger_data))))
    values = (
        read_valid_customer_values(larger_data)[list(CLUSTER_FEATURES)]
        .dropna()
        .to_numpy()
    )
    sizes, centroids = profile[:, 1], profile[:, 2:]
    assert list(profile[:, 0]) == [0, 1, 2] and sizes.sum() == len(values)
    assert np.allclose(np.average(centroids, 0, sizes), values.mean(0))
    assignments = compute_squared_distances(
        standardise(values, values), standardise(centroids, values)
    ).argmin(1)
    assert np.abs(np.bincount(assignments) - sizes).max() <= 0.02 * len(values)
    assert_near_optimal_clusters(values, assignments, numbered_by=1)


@pytest.mark.parametrize(
    "shape", ["outliers", "heavy_tails", "one_third_alike", "shapeless"]
)
def test_clustering_is_near_optimal_on_difficult_distributions(spark, shape):
    rng = np.random.default_rng(1)
    values = (
        rng.lognormal(0, 2, (3000, 4))
        if shape == "heavy_tails"
        else rng.uniform(0, 1, (3000, 4))
    )
    values[:, 3] = 0.1
    if shape == "outliers":
        values[0, 0], values[1, 1] = 1e13, 1e9
    if shape == "one_third_alike":
        values[:1000] = values[0]
    df = spark.createDataFrame(pd.DataFrame(values, columns=list("abcd")))
    model = fit_clusters(df, df.columns, 3, numbered_by="b")
    labelled = np.array(collect_tuples(df.withColumn("cluster", model.cluster())))
    assert_near_optimal_clusters(
        labelled[:, :4], labelled[:, 4].astype(int), numbered_by=1
    )


def test_clustering_isolates_outliers_only_when_it_reduces_cost(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(0, 1, (30_000, 5)) + 3 * rng.integers(0, 2, (30_000, 1))
    values[0, 0] = values[1, 1] = 1e13
    df = spark.createDataFrame(pd.DataFrame(values, columns=list("abcde")))
    sizes_df = df.groupBy(
        fit_clusters(df, df.columns, 3, numbered_by="c").cluster()
    ).count()
    assert sorted(size for _, size in collect_tuples(sizes_df)) == pytest.approx(
        [1, 15_000, 15_000], rel=0.02
    )


@pytest.mark.parametrize(
    ("values", "clusters"),
    [
        ([None], [None]),
        ([5, 5], [0, 0]),
        ([9, 1, 9, None], [1, 0, 1, None]),
        ([1, 2, 10**9], [0, 1, 2]),
    ],
)
def test_at_most_k_distinct_rows_get_one_cluster_each(spark, values, clusters):
    df = create_dataframe(spark, [(value,) for value in values], "x int")
    assert [
        row[0]
        for row in collect_tuples(
            df.select(fit_clusters(df, ["x"], 3, numbered_by="x").cluster())
        )
    ] == clusters


def test_clustering_converges_on_full_dataset_or_logs_non_convergence(spark, caplog):
    values = np.random.default_rng(2).uniform(0, 1, (4000, 3))
    df = spark.createDataFrame(pd.DataFrame(values, columns=list("abc"))).repartition(5)
    model = fit_clusters(df, df.columns, 3, numbered_by="a", restarts=4)
    points = standardise(values, values)
    assignments = compute_squared_distances(points, np.array(model.centres)).argmin(1)
    assert model.converged and np.allclose(
        [points[assignments == cluster].mean(0) for cluster in range(3)], model.centres
    )
    assert not fit_clusters(df, df.columns, 3, numbered_by="a", max_passes=2).converged
    assert "has not converged after 2 passes" in caplog.text


def test_export_is_labelled_with_model_fitted_on_stored_customers(
    spark, larger_data, tmp_path
):
    labelled_df = label_customer_export(spark, larger_data, str(tmp_path))
    assert_matches_sql(
        labelled_df.drop("cluster", "centre"), SEGMENTS_OF_EXPORT, larger_data
    )
    train_values = (
        read_valid_customer_values(larger_data)[list(CLUSTER_FEATURES)]
        .dropna()
        .to_numpy()
    )
    centroids = np.array(
        [
            centroid
            for _, centroid in sorted(
                collect_tuples(
                    labelled_df.select("cluster", "centre").dropna().distinct()
                )
            )
        ]
    )

    def assign_clusters(values: np.ndarray) -> np.ndarray:
        return compute_squared_distances(
            standardise(values, train_values), standardise(centroids, train_values)
        ).argmin(1)

    assert_near_optimal_clusters(
        train_values, assign_clusters(train_values), numbered_by=1
    )
    output_pdf = pd.read_parquet(tmp_path / "labelled_customers")
    features_pdf = output_pdf[list(CLUSTER_FEATURES)].dropna().astype(float)
    assert output_pdf["cluster"].dropna().to_dict() == dict(
        zip(features_pdf.index, assign_clusters(features_pdf.to_numpy()))
    )

    (tmp_path / "new.csv").write_text("renda_mensal\n0\n\n99999999\n")
    main(["label", str(tmp_path / "new.csv"), str(tmp_path), str(tmp_path)])
    relabelled_df = spark.read.parquet(str(tmp_path / "labelled_customers")).select(
        labelled_df.columns
    )
    assert sorted(collect_tuples(relabelled_df)) == [
        ("new.csv", 1, "Básico", None, None),
        ("new.csv", 2, "Premium", None, None),
    ]


def test_export_labelling_preserves_schema_without_stored_customers(spark, empty_data):
    assert label_customer_export(spark, empty_data).dtypes[-2:] == [
        ("cluster", "int"),
        ("centre", "array<double>"),
    ]


def test_regression_matches_numpy_least_squares(spark, larger_data):
    pdf = read_valid_customer_values(larger_data)[
        [*ATTRIBUTES, *MEMBERSHIPS, SCORE]
    ].dropna()
    design_matrix = np.column_stack(
        [np.ones(len(pdf)), pdf[list(ATTRIBUTES)], pdf[list(MEMBERSHIPS)] == "Sim"]
    )
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, pdf[SCORE])
    r_squared = pytest.approx(1 - rss / (len(pdf) * pdf[SCORE].var(ddof=0)), rel=1e-9)
    terms = zip(["intercept", *ATTRIBUTES, *MEMBERSHIPS], coefficients)
    expected = [
        (term, pytest.approx(value, rel=1e-8), len(pdf), r_squared)
        for term, value in terms
    ]
    assert collect_tuples(satisfaction_regression(spark, larger_data)) == expected


def test_regression_is_numerically_stable_with_extreme_outlier(spark, monkeypatch):
    monkeypatch.setattr(least_squares, "_FAN_IN", 3)
    amounts = [
        *np.random.default_rng(2).integers(0, 10**6, (500, 2)).tolist(),
        (10**14, 10**14),
    ]
    df = create_dataframe(
        spark,
        [(7 + 2 * a - 2 * b, a, b) for a, b in amounts],
        "y bigint, a bigint, b bigint",
    )
    fit = fit_least_squares(df.repartition(10), "y", {"a": col("a"), "b": col("b")})
    assert (
        fit.coefficients["a"],
        fit.coefficients["b"],
        fit.r_squared,
    ) == pytest.approx((2, -2, 1), rel=1e-6)


@pytest.mark.parametrize(
    ("rows", "r_squared"),
    [
        ([(1, 1, 2), (3, 2, 4), (2, 3, 6)], 0.25),
        ([(1, 1, 7), (3, 2, 7), (2, 3, 7), (9, None, 7)], 0.25),
        ([(1, 10**15 + 1, 7), (3, 10**15 + 2, 7), (2, 10**15 + 3, 7)], 0.25),
        ([(1, 1, 5), (2, 3, 4)], 1.0),
        ([(1, 1, 1), (2, 1, 1)], 0.0),
        ([(4, 1, 5), (4, 3, 4)], None),
    ],
    ids=[
        "collinear",
        "constant predictor",
        "huge offset",
        "too few rows",
        "nothing varies",
        "constant target",
    ],
)
def test_regression_reports_r_squared_for_degenerate_inputs(spark, rows, r_squared):
    fit = fit_least_squares(
        create_dataframe(spark, rows, "y int, a bigint, b int"),
        "y",
        {"a": col("a"), "b": col("b")},
    )
    assert fit.r_squared == (None if r_squared is None else pytest.approx(r_squared))


@pytest.mark.parametrize(
    ("query", "target"),
    [(churn_risk_scores, "churn"), (app_adoption_propensity, "usa_app_mobile")],
)
def test_holdout_auc_meets_logistic_regression_baseline(
    spark, larger_data, caplog, query, target
):
    with caplog.at_level(logging.INFO, "milepost"):
        scores = (
            query(spark, larger_data).toPandas().set_index("cliente_id").iloc[:, -1]
        )
    labelled_pdf = read_valid_customer_values(larger_data).dropna(subset=target)
    is_holdout = labelled_pdf.index % 5 == 0
    is_positive = labelled_pdf[target] == "Sim"
    features_pdf = labelled_pdf[list(CUSTOMER_NUMERIC_COLUMNS)]
    design_matrix = (
        ((features_pdf - features_pdf[~is_holdout].mean()) / features_pdf.std())
        .fillna(0)
        .assign(intercept=1.0)
    )
    x = design_matrix[~is_holdout].to_numpy()
    y = is_positive[~is_holdout].to_numpy()
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            (x.T * probabilities * (1 - probabilities)) @ x, x.T @ (y - probabilities)
        )
    model_scores = scores[labelled_pdf.index[is_holdout]]
    baseline_scores = design_matrix[is_holdout] @ weights
    assert (
        area_under_roc(model_scores, is_positive[is_holdout])
        >= area_under_roc(baseline_scores, is_positive[is_holdout]) - 0.01
    )
    assert abs(model_scores.mean() - is_positive[is_holdout].mean()) <= 0.05
    logged_metrics = caplog.records[-1].args[1]
    assert logged_metrics.rows == is_holdout.sum()
    assert logged_metrics.area_under_roc == pytest.approx(
        area_under_roc(model_scores, is_positive[is_holdout]), abs=0.001
    )


def test_holdout_labels_do_not_leak_and_identical_features_get_equal_scores(
    spark, awkward_data
):
    valid_df = read_valid_customers(spark, awkward_data)
    holdout_copies_df = valid_df.withColumns(
        {"cliente_id": (col("cliente_id") + 1000) * 5, "churn": lit("Sim")}
    )
    before, after = (
        dict(
            collect_tuples(
                score_customers(df, "churn", "risk")[0].select("cliente_id", "risk")
            )
        )
        for df in (valid_df, valid_df.unionByName(holdout_copies_df))
    )
    assert len(before) == valid_df.count() and all(
        0 <= risk <= 1 for risk in before.values()
    )
    for customer_id, risk in before.items():
        assert (
            after[(customer_id + 1000) * 5]
            == after[customer_id]
            == pytest.approx(risk, abs=1e-9)
        )


@pytest.mark.parametrize(
    ("label", "probability"), [(None, 0.5), ("Sim", 1.0), ("Não", 0.0)]
)
def test_scores_are_constant_with_fewer_than_two_classes(
    spark, awkward_data, label, probability
):
    valid_df = read_valid_customers(spark, awkward_data).withColumn(
        "churn", lit(label).cast("string")
    )
    scored_df, metrics = score_customers(valid_df, "churn", "risk")
    assert (
        collect_tuples(scored_df.select("risk").distinct()) == [(probability,)]
        and metrics.area_under_roc is None
    )


def test_models_handle_empty_input(spark, empty_data):
    for query in (
        customer_segmentation,
        cluster_profile,
        churn_risk_scores,
        app_adoption_propensity,
    ):
        assert query(spark, empty_data).count() == 0
    assert [
        row[1:] for row in collect_tuples(satisfaction_regression(spark, empty_data))
    ] == [(None, 0, None)] * 10
