"""Validate models and estimates against brute-force results on collected rows or held-out metrics."""

from __future__ import annotations

import logging
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from rosterlake.models import (
    attrition_forecast,
    engagement_profiles,
    pay_equity,
    risk_weights,
)
from rosterlake.reports import compensation, departments
from rosterlake.schema import DIM_EMPLOYEE, PERFORMANCE_FACT, STAGING
from rosterlake.sources.warehouse import read_table
from tests.helpers import (
    collect_multiset,
    make_dataframe,
    collect_rows,
    make_staging_row,
    write_tables,
)


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def assert_converged(weights: dict, rows: list) -> None:
    """Assert that one more Newton step, computed from the raw rows, leaves the weights unchanged."""

    def is_below(value, threshold):
        return value is not None and value < threshold

    valid_rows = [row for row in rows if row.DistanceFromHome is not None]
    features = [
        (
            1,
            is_below(r.PerformanceRating, 3),
            is_below(r.YearsAtCompany, 2),
            r.OverTime == "Yes",
            r.DistanceFromHome,
        )
        for r in valid_rows
    ]
    x = np.array(features, float).reshape(-1, 5)
    y = np.array([row.Attrition == "Yes" for row in valid_rows], float)
    w = np.array(
        [
            weights[term]
            for term in (
                "intercept",
                "low_rating",
                "short_tenure",
                "overtime",
                "distance",
            )
        ]
    )
    probs = np.exp(-np.logaddexp(0, -x @ w))
    step = np.linalg.solve(
        x.T * (probs * (1 - probs)) @ x + np.eye(5), x.T @ (probs - y) + w
    )
    assert w - step == pytest.approx(w, rel=1e-7, abs=1e-12)


def test_risk_weights_minimize_regularized_loss(spark, folder):
    weights = dict(collect_rows(risk_weights.fit_risk_weights(spark, folder)))
    assert_converged(weights, read_table(spark, folder, STAGING).collect())


@pytest.mark.parametrize("outlier", [50, 2**31 - 1, -(2**31)])
def test_risk_weights_converge_on_separable_data_with_outlier(spark, outlier):
    rows = [
        make_staging_row(
            n, DistanceFromHome=n % 40, Attrition="Yes" if n % 40 > 30 else "No"
        )
        for n in range(2000)
    ]
    staging = make_dataframe(
        spark,
        STAGING,
        [*rows, make_staging_row(-1, DistanceFromHome=outlier, Attrition="Yes")],
    )
    assert_converged(risk_weights.fit_weights(staging), staging.collect())


def fit_least_squares(design: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """Return OLS fitted values, using extended-precision iterative refinement for large outliers."""
    gram = design.T @ design
    moments = design.T @ observed
    coefs = np.zeros(len(gram), np.longdouble)
    for _ in range(3):
        coefs += np.linalg.lstsq(
            gram, (moments - gram @ coefs).astype(float), rcond=None
        )[0]
    return (design @ coefs).astype(float)


def assert_least_squares(result, rows: list) -> None:
    valid_rows = [row for row in rows if row.MonthlyIncome is not None]
    effects = list(
        {(name, row[name]) for row in valid_rows for name in ("JobRole", "JobLevel")}
    )
    design = np.array(
        [[row[name] == value for name, value in effects] for row in valid_rows], float
    )
    incomes = np.array([row.MonthlyIncome for row in valid_rows], float)
    fitted = fit_least_squares(design, incomes) if valid_rows else []
    expected = group_by_key(
        ((r.Department, r.Gender), pair)
        for r, *pair in zip(valid_rows, incomes, fitted)
    )

    actual = {row[:2]: row[2:] for row in collect_rows(result)}
    assert actual.keys() == expected.keys()
    for key, pairs in expected.items():
        assert actual[key] == pytest.approx(
            (len(pairs), *np.mean(pairs, axis=0)), rel=1e-8
        )


def test_expected_pay_matches_least_squares_fit(spark, folder):
    result = pay_equity.adjusted_pay_equity(spark, folder)
    assert_least_squares(result, read_table(spark, folder, STAGING).collect())


def test_expected_pay_with_little_or_no_level_overlap_between_roles(spark):
    rng = Random(5)
    role_levels = [(f"role {level}", level) for level in range(6) for _ in range(200)]
    role_levels += [("role 0", 1), ("role 1", 2), ("role 3", 4), (None, None)]
    rows = [
        make_staging_row(
            n,
            JobRole=role,
            JobLevel=level,
            Department=str(n % 97),
            MonthlyIncome=rng.randrange(9000),
        )
        for n, (role, level) in enumerate(role_levels)
    ]
    staging = make_dataframe(spark, STAGING, rows)
    assert_least_squares(
        pay_equity.expected_pay_by(staging, ["Department", "Gender"]), staging.collect()
    )


def test_expected_pay_with_high_cardinality_job_levels(spark):
    # Pay is additive in role and level, with a gender offset of +10 or -10 in each combination.
    staging = (
        spark.range(4 * 100_001)
        .selectExpr(
            "int(id div 4) AS JobLevel",
            "(id div 4 + id % 2) % 5 AS role",
            "id div 2 % 2 AS Gender",
        )
        .selectExpr(
            "*", "1000 * role + JobLevel % 977 + 20 * Gender - 10 AS MonthlyIncome"
        )
        .withColumn("JobRole", col("role").cast("string"))
    )
    for row in pay_equity.expected_pay_by(staging, ["JobRole", "Gender"]).collect():
        assert row.avg_monthly_income - row.avg_expected_income == pytest.approx(
            20 * row.Gender - 10
        )


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.67), ("sf0.1", 0.75)])
def test_attrition_model_meets_minimum_held_out_auc(
    spark, data_dir, caplog, scale, least_area
):
    with caplog.at_level(logging.INFO, "rosterlake"):
        predictions = attrition_forecast.predict_attrition(spark, f"{data_dir}/{scale}")
    rows = predictions.collect()
    assert len(rows) == read_table(spark, f"{data_dir}/{scale}", STAGING).count()
    assert all(
        0 <= row.leave_probability <= 1 and row.held_out == (row.employee_id % 5 == 0)
        for row in rows
    )

    probs, labels = np.array(
        [(r.leave_probability, r.is_leaver) for r in rows if r.held_out]
    ).T
    auc = (1 + np.sign(probs[labels == 1][:, None] - probs[labels == 0]).mean()) / 2
    assert auc >= least_area
    [metrics] = collect_rows(attrition_forecast.evaluate_held_out(predictions))
    assert metrics == pytest.approx(
        (len(labels), labels.sum(), auc, np.mean((probs - labels) ** 2))
    )
    assert "area_under_roc" in caplog.text


def test_forecast_fits_high_cardinality_roles_and_publishes_metrics(spark, tmp_path):
    rows = [
        make_staging_row(
            n,
            JobRole=f"role {n % 3001}",
            Attrition="Yes" if n % 3001 % 3 == 0 else "No",
        )
        for n in range(30_010)
    ]
    source = write_tables(tmp_path, {STAGING: rows})
    published = attrition_forecast.publish_forecast(spark, source)
    assert published.read(attrition_forecast.LEAVE_PROBABILITIES).count() == len(rows)
    assert (
        published.read(attrition_forecast.MODEL_QUALITY).first().area_under_roc > 0.99
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, awkward_tables):
    staging = read_table(spark, awkward_tables, STAGING)
    flipped_label = expr(
        "if(EmployeeNumber % 5 = 0, if(Attrition = 'Yes', 'No', 'Yes'), Attrition)"
    )
    before, after = (
        {
            row.employee_id: row.leave_probability
            for row in attrition_forecast.predict_leave_probabilities(df).collect()
        }
        for df in (staging, staging.withColumn("Attrition", flipped_label))
    )
    assert before == after
    assert all(0 <= prob <= 1 for prob in before.values())


@pytest.mark.parametrize(("numbers", "chance"), [([5, 10], 0.5), ([1, 5], 0.0)])
def test_empty_or_single_class_training_set_gives_constant_probability(
    spark, numbers, chance
):
    predictions = attrition_forecast.predict_leave_probabilities(
        make_dataframe(spark, STAGING, [make_staging_row(n) for n in numbers])
    )
    assert [row.leave_probability for row in predictions.collect()] == [chance, chance]


def test_model_quality_with_empty_input(spark, empty_tables):
    metrics = attrition_forecast.attrition_model_quality(spark, empty_tables)
    assert collect_rows(metrics) == [(0, 0, None, None)]


def points_by_segment(spark, folder) -> dict:
    staging = read_table(spark, folder, STAGING).select(
        STAGING.key, *engagement_profiles.SCORE_COLUMNS
    )
    points = {row[0]: row[1:] for row in collect_rows(staging)}
    result = collect_rows(engagement_profiles.engagement_segments(spark, folder))
    assert sorted(row[0] for row in result) == sorted(points)
    for employee_id, is_complete, segment in result:
        assert is_complete == (None not in points[employee_id]) == (segment is not None)
    return group_by_key(
        (segment, points[employee_id])
        for employee_id, is_complete, segment in result
        if is_complete
    )


def test_employees_are_assigned_to_nearest_centroid(spark, folder):
    segments = points_by_segment(spark, folder)
    centroids = {
        segment: np.mean(points, axis=0) for segment, points in segments.items()
    }
    for segment, points in segments.items():
        for point in set(points):
            assert (
                min(centroids, key=lambda k: np.sum((centroids[k] - point) ** 2))
                == segment
            )


def test_centroid_initialization_considers_all_responses(spark):
    def make_responses(count: int, min_score: int):
        score_columns = enumerate(engagement_profiles.SCORE_COLUMNS)
        return spark.range(count).selectExpr(
            *(
                f"int({min_score} + id div {5**i} % 5) AS {column}"
                for i, column in score_columns
            )
        )

    centroids = engagement_profiles.fit_centres(
        make_responses(2 * 5**5, 1).union(make_responses(5**5, 101)), 2
    )
    assert centroids.tolist() == [[3.0] * 5, [103.0] * 5]


def test_raises_when_centroids_do_not_converge(spark, sample_tables, monkeypatch):
    monkeypatch.setattr(engagement_profiles, "_MAX_PASSES", 1)
    with pytest.raises(ArithmeticError):
        engagement_profiles.engagement_segments(spark, sample_tables)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_four_segments_meet_minimum_explained_variance(spark, data_dir, scale):
    segments = points_by_segment(spark, f"{data_dir}/{scale}")
    assert sorted(segments, key=lambda segment: np.mean(segments[segment])) == [
        1,
        2,
        3,
        4,
    ]
    inertia = sum(
        len(points) * np.var(points, axis=0).sum() for points in segments.values()
    )
    all_points = np.concatenate(list(segments.values()))
    assert inertia <= 0.55 * len(all_points) * np.var(all_points, axis=0).sum()


def test_segments_do_not_depend_on_partitioning(spark, sample_tables, tmp_path):
    repartitioned = read_table(spark, sample_tables, STAGING).repartition(7)
    repartitioned.write.parquet(f"{tmp_path}/{STAGING.name}.parquet")
    get_segments = engagement_profiles.engagement_segments
    assert collect_multiset(get_segments(spark, str(tmp_path))) == collect_multiset(
        get_segments(spark, sample_tables)
    )


def test_fewer_distinct_responses_than_segments(spark, tmp_path):
    rows = [
        make_staging_row(
            n, **dict.fromkeys(engagement_profiles.SCORE_COLUMNS, 1 + n % 2)
        )
        for n in range(4)
    ]
    segments = points_by_segment(spark, write_tables(tmp_path, {STAGING: rows}))
    assert segments == {1: [(1,) * 5] * 2, 2: [(2,) * 5] * 2}


def test_pay_band_percentiles_are_observed_incomes_within_rank_tolerance(spark, folder):
    staging = (
        read_table(spark, folder, STAGING).filter("MonthlyIncome IS NOT NULL").collect()
    )
    incomes = group_by_key(
        ((row.JobRole, row.JobLevel), row.MonthlyIncome) for row in staging
    )
    bands = {
        row[:2]: row[2:] for row in collect_rows(compensation.pay_bands(spark, folder))
    }
    assert bands.keys() == incomes.keys()
    for key, (count, *percentiles) in bands.items():
        assert count == len(incomes[key])
        assert percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.1, 0.25, 0.5, 0.75, 0.9), percentiles):
            ranks = [
                rank
                for rank, income in enumerate(sorted(incomes[key]), 1)
                if income == estimate
            ]
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_rated_employees_are_estimated_within_five_percent(spark, folder):
    department_by_employee = {
        row.employee_id: row.department
        for row in read_table(spark, folder, DIM_EMPLOYEE).collect()
    }
    rated_ids = group_by_key(
        ((department_by_employee[fact.employee_id], month), fact.employee_id)
        for fact in read_table(spark, folder, PERFORMANCE_FACT).collect()
        if fact.employee_id in department_by_employee
        for month in (fact.date_key.replace(day=1), None)
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(departments.rated_employee_estimates(spark, folder))
    }
    assert estimates.keys() == rated_ids.keys()
    for key, (score_rows, employee_count) in estimates.items():
        assert score_rows == len(rated_ids[key])
        assert employee_count == pytest.approx(len(set(rated_ids[key])), rel=0.05)
