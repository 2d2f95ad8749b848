"""Test estimates and models against exact values, reference solutions and holdout data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from pulsecard import SurveyProgram, Warehouse
from pulsecard.commands import COMMANDS
from pulsecard.definitions import load_definition
from pulsecard.jobs.respondent_sketches import approx_respondents_rollup
from pulsecard.models.classification import recommend_top_box_model, response_propensity
from pulsecard.models.clustering import fit_centroids, respondent_segments
from pulsecard.models.effects import adjusted_physician_effects
from pulsecard.models.forecast import score_forecast
from pulsecard.models.imputation import missing_rating_imputation
from pulsecard.models.regression import case_mix_adjusted_scores, key_driver_regression
from pulsecard.models.uncertainty import bootstrap_score_intervals
from pulsecard.models.weighting import raked_survey_weights
from pulsecard.plans.trends.returns import approx_return_lag_quantiles
from tests.comparing import assert_same_rows, connect_duckdb, collect_rows
from tests.tables import answer, records, write_tables

PROGRAM = SurveyProgram()
WIDE_TABLE_SQL = f"({load_definition('survey_wide_table')})"
VISITS_SQL = """(
    SELECT
        account_key, if(department_key = 0, 378, department_key) AS department, sex, discharge_date,
        year(birth_date) // 10 AS decade,
        discharge_date - birth_date AS age_days,
        EXISTS (FROM responses WHERE account_key = accounts.account_key AND value IS NOT NULL)
            AS responded
    FROM accounts LEFT JOIN patients USING (patient_key)
)"""


@pytest.fixture(params=["awkward", "medium"])
def folder(request):
    return request.getfixturevalue(request.param)


def query(folder, sql):
    return connect_duckdb(folder).sql(sql).df()


def compute_section_means(wide_pdf, sections):
    section_columns = {
        name: [f"q{question}" for question in PROGRAM.sections[name]]
        for name in sections
    }
    return pd.DataFrame(
        {
            name: wide_pdf[columns].astype(float).mean(axis=1)
            for name, columns in section_columns.items()
        }
    )


def compute_auc(labels, scores):
    is_positive = np.asarray(labels, dtype=bool)
    mean_rank = pd.Series(np.asarray(scores, dtype=float)).rank()[is_positive].mean()
    return (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()


def with_changed_values(spark, folder, condition, value):
    warehouse = Warehouse.open(spark, folder)
    updated_value = when(expr(condition), value).otherwise(col("value"))
    return warehouse.with_tables(
        responses=warehouse["responses"].withColumn("value", updated_value)
    )


@pytest.mark.parametrize(
    "name",
    [
        "adjusted_physician_effects",
        "approx_respondents_rollup",
        "approx_return_lag_quantiles",
        "bootstrap_score_intervals",
        "case_mix_adjusted_scores",
        "key_driver_regression",
        "missing_rating_imputation",
        "raked_survey_weights",
        "recommend_top_box_model",
        "respondent_segments",
        "response_propensity",
        "score_forecast",
    ],
)
def test_empty_input_returns_no_rows_or_only_an_empty_total(spark, empty, name):
    result_df = COMMANDS[name](spark, empty)
    has_total = name in ("approx_return_lag_quantiles", "key_driver_regression")
    assert (
        collect_rows(result_df)
        == [(None, 0, *[None] * (len(result_df.columns) - 2))] * has_total
    )


@pytest.mark.parametrize("tables", ["awkward", "large"])
def test_sketches_estimate_respondents_at_every_rollup_level(spark, request, tables):
    folder = request.getfixturevalue(tables)
    exact_rows = (
        connect_duckdb(folder)
        .sql(load_definition("exact_respondents_rollup"))
        .fetchall()
    )
    exact = {row[:4]: row[4] for row in exact_rows}
    estimated = {
        row[:4]: row[4]
        for row in collect_rows(approx_respondents_rollup(spark, folder))
    }
    assert estimated == pytest.approx(exact, rel=0.04, abs=1)


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    lags = query(
        folder,
        f"FROM ({load_definition('return_lags')}) WHERE department_key IS NOT NULL",
    )
    groups = {
        None: lags.lag_days,
        **dict(list(lags.groupby("department_key").lag_days)),
    }
    rows = collect_rows(approx_return_lag_quantiles(spark, folder))
    assert len(rows) == len(groups)
    for department, survey_count, *estimates, max_lag in rows:
        lag_days = groups[department]
        assert (survey_count, max_lag) == (len(lag_days), lag_days.max())
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert estimate in lag_days.values
            assert (
                (lag_days < estimate).mean() - 0.001
                <= quantile
                <= (lag_days <= estimate).mean() + 0.001
            )


def test_bootstrap_intervals_match_clustered_standard_error(spark, folder):
    surveys = query(
        folder,
        f"""SELECT
            fiscal_year, service_line, domain, survey_id, sum(top_box) AS top, count(*) AS given
        FROM ({load_definition('domain_answers')}) WHERE answered = 1 GROUP BY ALL""",
    )
    groups = surveys.groupby(["fiscal_year", "service_line", "domain"])
    rows = collect_rows(bootstrap_score_intervals(spark, folder))
    assert len(rows) == len(groups)
    for *key, respondents, share, lower, upper in rows:
        group = groups.get_group(tuple(key))
        assert (respondents, share) == (
            len(group),
            pytest.approx(group.top.sum() / group.given.sum()),
        )
        assert 0 <= lower <= upper <= 1
        std_error = (
            np.sqrt(((group.top - share * group.given) ** 2).sum()) / group.given.sum()
        )
        if respondents == 1:
            assert lower == upper == share
        elif respondents >= 100:
            normal_interval = (share - 1.96 * std_error, share + 1.96 * std_error)
            assert (lower, upper) == pytest.approx(normal_interval, abs=0.4 * std_error)


def test_bootstrap_is_deterministic_regardless_of_partitioning(
    spark, awkward, settings
):
    first_run = collect_rows(bootstrap_score_intervals(spark, awkward))
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert sorted(collect_rows(bootstrap_score_intervals(spark, awkward))) == sorted(
        first_run
    )


def reference_raking_weights(folder, num_iterations):
    visits = query(folder, f"FROM {VISITS_SQL}")
    visits["weight"] = visits.responded.astype(float)
    for dimension in ("department", "decade", "sex") * num_iterations:
        grouped_weights = visits.groupby(dimension, dropna=False).weight
        factors = grouped_weights.transform("size") / grouped_weights.transform("sum")
        visits.loc[visits.responded, "weight"] *= factors
    return list(
        visits[visits.responded][["account_key", "weight"]].itertuples(index=False)
    )


def test_cell_level_raking_matches_visit_level_raking(spark, folder):
    assert_same_rows(
        collect_rows(raked_survey_weights(spark, folder)),
        reference_raking_weights(folder, 30),
    )


def test_effects_match_closed_form_ridge_solution(spark, folder):
    surveys = query(
        folder,
        f"""SELECT
            physician_key AS physician, department_key AS department, 25.0 * (q446 - 1) AS score
        FROM {WIDE_TABLE_SQL} JOIN physicians USING (physician_key) JOIN departments USING (department_key)
        WHERE q446 IS NOT NULL""",
    )
    design = pd.get_dummies(
        surveys[["physician", "department"]].astype(str), dtype=float
    )
    penalised_gram = design.T @ design + 10 * np.eye(design.shape[1])
    effects = np.linalg.solve(
        penalised_gram, design.T @ (surveys.score - surveys.score.mean())
    )
    expected = [
        (
            column.split("_")[0],
            int(column.split("_")[1]),
            int(design[column].sum()),
            effect,
        )
        for column, effect in zip(design.columns, effects, strict=True)
    ]
    assert_same_rows(collect_rows(adjusted_physician_effects(spark, folder)), expected)


def test_effects_satisfy_normal_equations_with_thousands_of_departments(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    survey_count = 21_000
    surveys = pd.DataFrame(
        {
            "department": np.arange(survey_count) % 7000,
            "physician": rng.integers(900, size=survey_count),
        }
    )
    ratings = rng.integers(1, 4, size=survey_count) + surveys.physician % 3
    rows = [
        answer(
            survey_id,
            446,
            str(ratings[survey_id]),
            department_key=department,
            physician_key=physician,
        )
        for survey_id, department, physician in surveys.itertuples()
    ]
    keys = [(key,) for key in range(7000)]
    lookups = {name: records(name, *keys) for name in ("departments", "physicians")}
    result_df = adjusted_physician_effects(
        spark, write_tables(tmp_path, responses=rows, **lookups)
    )

    effects = (
        result_df.toPandas()
        .set_index(["entity_kind", "entity_key"])
        .effect.sort_index()
    )
    surveys["department"] = surveys.department.replace(0, PROGRAM.main_department_key)
    residuals = 25 * (ratings - ratings.mean()) - sum(
        surveys[column].map(effects[column]) for column in surveys
    )
    for kind in surveys:
        assert np.allclose(
            residuals.groupby(surveys[kind]).sum(), 10 * effects[kind], atol=1e-6
        )


def test_key_driver_regression_matches_survey_level_ridge_fit(spark, folder):
    wide_pdf = query(folder, f"FROM {WIDE_TABLE_SQL}")
    surveys = (
        compute_section_means(wide_pdf, PROGRAM.sections)
        .join(wide_pdf[["q446", "department_key"]])
        .dropna()
    )
    expected = []
    for department, group in [(None, surveys), *surveys.groupby("department_key")]:
        design = np.column_stack([np.ones(len(group)), group[list(PROGRAM.sections)]])
        target = group.q446.to_numpy(float)
        augmented_design = np.vstack([design, np.eye(6)[1:]])
        coefs = np.linalg.lstsq(augmented_design, np.append(target, np.zeros(5)))[0]
        expected.append(
            (
                department,
                len(group),
                *coefs,
                np.sqrt(np.mean((design @ coefs - target) ** 2)),
            )
        )
    assert_same_rows(
        collect_rows(key_driver_regression(spark, folder)), expected, tolerance=1e-7
    )


def reference_adjusted_scores(folder):
    visits = query(
        folder,
        f"""SELECT
            department_key, 25.0 * (rating - 1) AS score, 1 AS one,
            (discharge_date - birth_date) / 365.25 AS age,
            ln(stay_minutes) AS stay,
            sex IS NOT DISTINCT FROM 'F' AS female
        FROM ({load_definition('rated_visits')}) JOIN patients USING (patient_key)
        WHERE stay_minutes > 0 AND department_key IS NOT NULL AND age BETWEEN 0 AND 110""",
    )
    design = visits[["one", "age", "stay", "female"]].to_numpy(float)
    visits["fitted"] = design @ np.linalg.lstsq(design, visits.score)[0]
    visits["adjusted"] = visits.score - visits.fitted + visits.score.mean()
    return [
        (department, len(group), *group[["score", "fitted", "adjusted"]].mean())
        for department, group in visits.groupby("department_key")
    ]


def test_case_mix_matches_visit_level_least_squares(spark, folder):
    assert_same_rows(
        collect_rows(case_mix_adjusted_scores(spark, folder)),
        reference_adjusted_scores(folder),
    )


def test_case_mix_handles_constant_and_collinear_predictors(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        responses=[
            answer(key, 446, str(key % 5 + 1), account_key=key) for key in range(7)
        ],
        accounts=records(
            "accounts",
            *((key, key % 2, 378 + key % 3, date(2019, 7, 1), 77) for key in range(7)),
        ),
        patients=records(
            "patients", (0, date(1950, 1, 1), "F"), (1, date(1990, 1, 1), "M")
        ),
    )
    assert_same_rows(
        collect_rows(case_mix_adjusted_scores(spark, folder)),
        reference_adjusted_scores(folder),
    )


def test_clustering_converges_and_is_no_worse_than_quartile_baseline(spark, folder):
    sections = ["arrival", "nurses", "doctors"]
    wide_pdf = (
        query(folder, f"FROM {WIDE_TABLE_SQL}").set_index("survey_id").sort_index()
    )
    result_pdf = (
        respondent_segments(spark, folder)
        .toPandas()
        .set_index("survey_id")
        .sort_index()
    )
    points = result_pdf[sections]
    pd.testing.assert_frame_equal(
        points, compute_section_means(wide_pdf, sections).dropna()
    )

    centroids = points.groupby(result_pdf.segment).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == result_pdf.segment).mean() > 0.999

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert compute_inertia(result_pdf.segment) <= compute_inertia(
        pd.qcut(points.sum(axis=1).rank(method="first"), 4, labels=False)
    )


def test_no_cluster_is_empty_with_heavily_skewed_weights(spark):
    points = np.array([[1.0, 1], [1, 2], [2, 1], [4, 4], [5, 5]])
    weighted_points = zip(points.tolist(), [1, 1, 1, 1, 10**6], strict=True)
    centroids = fit_centroids(
        spark.createDataFrame(weighted_points, "point array<double>, weight long"), 4
    )
    assert (
        len(set(((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1))) == 4
    )


def test_imputation_covers_exactly_the_missing_and_holdout_ratings(spark, awkward):
    expected_sql = f"""SELECT survey_id, question_id, rating FROM ({load_definition('survey_ratings')})
        WHERE rating IS NULL OR (survey_id::HUGEINT + question_id) % 10 = 0"""
    rows = collect_rows(missing_rating_imputation(spark, awkward))
    assert_same_rows(
        [row[:3] for row in rows], connect_duckdb(awkward).sql(expected_sql).fetchall()
    )
    assert all(1 <= row[3] <= 5 for row in rows)


def test_imputation_outperforms_survey_mean_without_holdout_leakage(spark, medium):
    is_holdout = "(survey_id + question_id) % 10 = 0"
    result_df = missing_rating_imputation(spark, medium)
    baseline_sql = f"""SELECT survey_id, coalesce(avg(rating) FILTER (NOT {is_holdout}), 4.4) AS usual
        FROM ({load_definition('survey_ratings')}) GROUP BY ALL"""
    scored = result_df.toPandas().dropna().merge(query(medium, baseline_sql))
    rmses = [
        np.sqrt(((scored[column] - scored.actual) ** 2).mean())
        for column in ("predicted", "usual")
    ]
    assert len(scored) > 2000 and rmses[0] < 0.97 * rmses[1]

    perturbed_warehouse = with_changed_values(
        spark, medium, f"{is_holdout} AND value = '5'", "1"
    )
    rerun_df = missing_rating_imputation(spark, perturbed_warehouse)
    assert_same_rows(
        collect_rows(rerun_df.drop("actual")), collect_rows(result_df.drop("actual"))
    )


def test_recommendation_model_generalises_to_holdout_surveys(spark, medium, tmp_path):
    holdout = query(
        medium,
        f"FROM {WIDE_TABLE_SQL} WHERE q450 IS NOT NULL AND received_date >= '2019-07-01'",
    )
    result_df = recommend_top_box_model(spark, medium, output=tmp_path)
    scored = result_df.toPandas().merge(holdout, how="outer")
    assert (scored.label == (scored.q450 == 5)).all() and len(scored) == len(holdout)
    specific_ratings = scored[
        [f"q{question}" for question in PROGRAM.specific_questions]
    ].astype(float)
    baseline_auc = compute_auc(scored.label, specific_ratings.mean(axis=1).fillna(3))
    assert compute_auc(scored.label, scored.probability) > baseline_auc - 0.01
    assert scored.probability.mean() == pytest.approx(scored.label.mean(), abs=0.04)
    assert (tmp_path / "recommend_model").is_dir()

    is_holdout = f"survey_id IN {tuple(holdout.survey_id)}"
    outcome_filter = f"{is_holdout} AND question_id IN (446, 449, 450) AND value = '5'"
    rerun_df = recommend_top_box_model(
        spark, with_changed_values(spark, medium, outcome_filter, "2")
    )
    assert_same_rows(
        collect_rows(rerun_df.drop("label")),
        collect_rows(result_df.drop("label")),
        tolerance=1e-6,
    )


def test_propensity_model_generalises_to_holdout_visits(spark, medium):
    visits = query(medium, f"FROM {VISITS_SQL}")
    holdout = visits[visits.discharge_date.between("2019-07-01", "2020-06-30")]
    result_df = response_propensity(spark, medium)
    scored = result_df.toPandas().merge(holdout, how="outer", on="account_key")
    assert (scored.responded_x == scored.responded_y).all() and len(scored) == len(
        holdout
    )
    baseline_auc = compute_auc(scored.responded_x, scored.age_days.fillna(0))
    assert compute_auc(scored.responded_x, scored.probability) > baseline_auc
    training_response_rate = visits[
        visits.discharge_date < "2019-07-01"
    ].responded.mean()
    assert scored.probability.mean() == pytest.approx(training_response_rate, abs=0.02)

    perturbed_warehouse = with_changed_values(
        spark, medium, f"account_key IN {tuple(holdout.account_key)}", None
    )
    rerun_df = response_propensity(spark, perturbed_warehouse)
    assert_same_rows(
        collect_rows(rerun_df.drop("responded")),
        collect_rows(result_df.drop("responded")),
        tolerance=1e-6,
    )


@pytest.mark.parametrize("model", [recommend_top_box_model, response_propensity])
def test_classifiers_handle_edge_cases_and_missing_training_data(
    spark, awkward, tmp_path, model
):
    cold_start_folder = write_tables(
        tmp_path,
        responses=[answer(1, 450, "5")],
        accounts=records("accounts", (1, None, None, date(2019, 7, 1))),
    )
    for folder in (awkward, cold_start_folder):
        probabilities = [row.probability for row in model(spark, folder).collect()]
        assert probabilities and all(
            0 < probability < 1 for probability in probabilities
        )


def test_forecast_covers_every_series_without_future_data_leakage(spark, awkward):
    expected_sql = f"""
        WITH answers AS (FROM ({load_definition('domain_answers')}) WHERE answered = 1),
        series AS (
            SELECT DISTINCT service_line, domain FROM answers WHERE received_date < '2020-01-01'
        )
        SELECT service_line, domain, received_month, count(*) FILTER (top_box = 1), count(answered)
        FROM (SELECT *, make_date(2020, unnest(range(1, 7)), 1) AS received_month FROM series)
        LEFT JOIN answers USING (service_line, domain, received_month)
        GROUP BY ALL"""
    rows = collect_rows(score_forecast(spark, awkward))
    assert_same_rows(
        [row[:3] + row[4:] for row in rows],
        connect_duckdb(awkward).sql(expected_sql).fetchall(),
    )
    assert all(0 <= row[3] <= 1 for row in rows)
    perturbed_warehouse = with_changed_values(
        spark, awkward, "received_date >= '2020-01-01'", "1"
    )
    assert_same_rows(
        [row[:4] for row in collect_rows(score_forecast(spark, perturbed_warehouse))],
        [row[:4] for row in rows],
    )


def test_forecast_is_no_worse_than_historical_mean(spark, large):
    baseline_sql = f"""SELECT service_line, domain, avg(top_box) AS usual
        FROM ({load_definition('domain_answers')})
        WHERE answered = 1 AND received_date < '2020-01-01' GROUP BY ALL"""
    monthly = score_forecast(spark, large).toPandas().merge(query(large, baseline_sql))
    forecast_error, baseline_error = (
        (monthly[column] * monthly.actual_answered - monthly.actual_top_box).abs().sum()
        for column in ("forecast", "usual")
    )
    assert forecast_error <= baseline_error
