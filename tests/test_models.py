"""Tests that compare the models with closed-form solutions and with simple baselines on held-out data."""

import math
from datetime import timedelta
from decimal import Decimal
from statistics import mean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tallyard.models.classifier import train_classifier, with_probability
from tallyard.models.clusters import with_clusters
from tallyard.models.odds import estimate_odds_ratios
from tallyard.models.ridge import DesignMatrixSpec, FoldedRidge
from tallyard.plans.alerts.forecast import hourly_views_forecast
from tallyard.plans.callcentre.efficiency import agent_clusters
from tallyard.plans.catalogue.prediction import game_sales_model
from tallyard.plans.experiments.shop import adjusted_conversion_odds
from tallyard.plans.marketing.early_value import lifetime_value_forecast
from tallyard.plans.product.churn import churn_risk_model
from tallyard.session import materialize
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    index_by_key,
    collect_rows,
    run_sql,
    run_reference_query,
    get_sql_statements,
    stored,
    write_tables,
)


def collect_as_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(df))


def auc(labels, scores) -> float:
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores, float)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def fit_cells(spark, groups: dict[str, list[tuple]]) -> dict:
    """Fit a logistic regression per group from (x, z, successes, failures) contingency table cells."""
    rows = [
        (name, bool(x), bool(z), outcome)
        for name, cells in groups.items()
        for x, z, successes, failures in cells
        for outcome in [True] * successes + [False] * failures
    ]
    units_df = spark.createDataFrame(
        rows, "name string, x boolean, z boolean, y boolean"
    )
    return index_by_key(
        estimate_odds_ratios(
            units_df, col("y"), {"x": col("x"), "z": col("z")}, ["name"]
        ),
        "name",
        "term",
    )


def test_saturated_logistic_model_matches_contingency_table_odds_ratio(spark):
    fit = fit_cells(spark, {"g": [(0, 0, 10, 40), (1, 0, 30, 20), (0, 1, 1, 999)]})
    assert fit["g", "x"]["odds_ratio"] == pytest.approx(6)
    assert fit["g", "x"]["std_error"] == pytest.approx(
        math.sqrt(1 / 10 + 1 / 40 + 1 / 30 + 1 / 20)
    )
    assert fit["g", "z"]["odds_ratio"] == pytest.approx(4 / 999)


def test_logistic_coefficients_are_null_iff_no_unique_finite_mle_exists(spark):
    groups = {
        "constant term": [(0, 0, 3, 4), (1, 0, 5, 2)],
        "equal terms": [(0, 0, 3, 4), (1, 1, 5, 2)],
        "nobody buys": [(0, 0, 0, 4), (1, 0, 0, 2), (0, 1, 0, 3)],
        "all with z buy": [
            (0, 0, 300, 400),
            (1, 0, 500, 200),
            (0, 1, 3, 0),
            (1, 1, 1, 0),
        ],
        "separated by a sum": [(0, 0, 0, 4), (1, 0, 5, 2), (0, 1, 3, 3), (1, 1, 2, 0)],
        "pure cells that no line separates": [
            (0, 0, 0, 4),
            (1, 0, 5, 0),
            (0, 1, 3, 0),
            (1, 1, 0, 2),
        ],
    }
    fit = fit_cells(spark, groups)
    assert {name for (name, _), row in fit.items() if row["converged"]} == {
        "pure cells that no line separates"
    }
    assert all((row["coefficient"] is None) != row["converged"] for row in fit.values())


def test_conversion_odds_solve_the_likelihood_equations(spark, sample_dir, tmp_path):
    units = pd.DataFrame(
        run_sql(
            f"""SELECT experiment, orders > 0 AS bought, true AS intercept, arm <> control_arm AS treated,
                       coalesce(traffic_source = 'ads', false) AS ads, coalesce(os = 'ios', false) AS ios
                FROM ({get_sql_statements()["experiment_unit_metrics"]}) JOIN experiments USING (experiment)
                LEFT JOIN app_users USING (user_id) WHERE surface = 'shop'""",
            sample_dir,
        )
    )
    estimates = collect_as_pandas(
        adjusted_conversion_odds(spark, sample_dir, str(tmp_path))
    )
    for experiment, experiment_units in units.groupby("experiment"):
        fit = estimates[estimates.experiment == experiment]
        design_matrix = experiment_units[fit.term].to_numpy(float)
        probability = 1 / (1 + np.exp(-design_matrix @ fit.coefficient.to_numpy()))
        fisher_information = design_matrix.T @ (
            design_matrix * (probability * (1 - probability))[:, None]
        )
        assert set(fit.users) == {len(experiment_units)}
        assert design_matrix.T @ (
            experiment_units.bought - probability
        ) == pytest.approx(0, abs=1e-8)
        assert list(fit.std_error) == pytest.approx(
            np.sqrt(np.diag(np.linalg.inv(fisher_information)))
        )
    assert [row["converged"] for row in stored(spark, tmp_path, "fits")] == [
        True
    ] * units.experiment.nunique()


def assert_good_clusters(clustered: pd.DataFrame, features: list[str]) -> None:
    standardized = (
        (clustered[features] - clustered[features].mean())
        / clustered[features].std(ddof=0)
    ).fillna(0)
    centroids = standardized.groupby(clustered.cluster).mean()
    assert list(centroids.index) == list(range(1, len(centroids) + 1))
    assert len(centroids) <= 4
    assert centroids.sum(axis=1).is_monotonic_increasing
    nearest_cluster = (
        np.linalg.norm(
            standardized.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        ).argmin(axis=1)
        + 1
    )
    assert (nearest_cluster == clustered.cluster).mean() >= 0.99

    def inertia(labels):
        return (
            ((standardized - standardized.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert (
        inertia(clustered.cluster)
        <= inertia([clustered[name] > clustered[name].median() for name in features])
        + 1e-9
    )


def test_agent_clusters_converge_and_outperform_median_split(
    spark, large_sample_dir, tmp_path
):
    agents = collect_as_pandas(
        agent_clusters(spark, large_sample_dir, target=str(tmp_path))
    )
    assert_good_clusters(agents, ["missed_share", "mean_wait"])
    summary = {
        row["cluster"]: row["mean_wait"] for row in stored(spark, tmp_path, "clusters")
    }
    assert summary == pytest.approx(
        agents.groupby("cluster").mean_wait.mean().to_dict()
    )


@pytest.mark.parametrize(
    "points",
    [
        [(1.0, 2.0)],
        [(0.5, float(y % 7)) for y in range(40)],
        [(1e6, -1e5), *np.random.default_rng(6).lognormal(0, 2, (300, 2)).tolist()],
    ],
    ids=["one point", "a constant feature", "a far outlier"],
)
def test_clustering_handles_edge_cases(spark, points):
    clustered_df = with_clusters(
        materialize(spark.createDataFrame(points, "x double, y double")), ["x", "y"]
    )
    assert_good_clusters(collect_as_pandas(clustered_df), ["x", "y"])


def test_churn_risk_model_outperforms_baselines(spark, sample_dir, tmp_path):
    scores = collect_as_pandas(
        churn_risk_model(spark, sample_dir, target=str(tmp_path))
    )
    metrics = index_by_key(stored(spark, tmp_path, "quality"), "predictor")
    assert metrics["model"]["auc"] == pytest.approx(auc(scores.churned, scores.risk))
    assert metrics["inactive_share"]["auc"] == pytest.approx(
        auc(scores.churned, -scores.active_days)
    )
    assert metrics["model"]["auc"] > metrics["inactive_share"]["auc"]
    assert (
        rmse(scores.risk - scores.churned) ** 2
        < metrics["training_rate"]["mean_squared_error"]
    )


def test_future_data_does_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables(seed=1, users=60)

    def write_with_logs_before(cutoff: str) -> str:
        log_names = "feed_actions", "message_actions"
        logs = {
            name: [row for row in tables[name] if row[-2] < at(cutoff)]
            for name in log_names
        }
        return write_tables(tmp_path / cutoff, **(tables | logs))

    full_df, truncated_df = (
        churn_risk_model(spark, data_dir)
        for data_dir in (awkward_dir, write_with_logs_before("02-19"))
    )
    assert_same_rows(
        full_df.drop("churned"), collect_rows(truncated_df.drop("churned"))
    )
    full_df, truncated_df = (
        hourly_views_forecast(spark, data_dir)
        for data_dir in (awkward_dir, write_with_logs_before("02-26"))
    )
    assert_same_rows(full_df.drop("actual"), collect_rows(truncated_df.drop("actual")))


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([True] * 20, 1), ([False] * 20, 0)]
)
def test_classifier_handles_empty_or_single_class_training_data(
    spark, labels, expected
):
    schema = "y boolean, x double, kind string"
    training_df = spark.createDataFrame(
        [(label, 1.0, "seen") for label in labels], schema
    )
    model = train_classifier(training_df, "y", ["x"], ["kind"])
    scored_df = with_probability(
        model,
        spark.createDataFrame([(None, 1.0, "new"), (None, 1.0, None)], schema),
        "p",
    )
    assert [row["p"] for row in scored_df.collect()] == pytest.approx(
        [expected] * 2, abs=0.01
    )


def test_ltv_forecast_ranks_buyers_better_than_early_revenue(
    spark, large_sample_dir, tmp_path
):
    forecasts = collect_as_pandas(
        lifetime_value_forecast(spark, large_sample_dir, target=str(tmp_path))
    )
    assert (forecasts.forecast >= 0).all()
    labeled = forecasts.dropna()
    later_revenue = labeled.later_revenue.astype(float)
    assert auc(later_revenue > 0, labeled.forecast) > auc(
        later_revenue > 0, labeled.early_revenue
    )
    (training_stats,) = run_sql(
        """SELECT sum(revenue)::DOUBLE / count(DISTINCT u.user_id) AS mean
           FROM (SELECT user_id, min(ts)::DATE AS since FROM visits GROUP BY ALL HAVING since < DATE '2024-01-23') u
           LEFT JOIN (SELECT DISTINCT * FROM purchases WHERE revenue > 0) p
             ON p.user_id = u.user_id AND ts::DATE - since BETWEEN 7 AND 27""",
        large_sample_dir,
    )
    assert any(
        0.5 < labeled.forecast.mean() / actual < 2
        for actual in (later_revenue.mean(), training_stats["mean"])
    )
    assert index_by_key(stored(spark, tmp_path, "quality"), "predictor")["model"][
        "examples"
    ] == len(labeled)


def test_ltv_forecast_accounts_for_heavy_tail_without_data_leakage(spark, tmp_path):
    first_visit_ts = {
        user: at("01-02" if user < 1000 else "01-25") for user in range(2000)
    }
    visits = [(user, user, ts, None, "search") for user, ts in first_visit_ts.items()]
    revenue_by_user = {
        user: Decimal(5000 if user % 1000 < 4 else 10)
        for user in first_visit_ts
        if user % 1000 < 500
    }
    orders = [
        (user, user, first_visit_ts[user] + timedelta(days=10), amount)
        for user, amount in revenue_by_user.items()
    ]
    return_visits = [
        (-user, user, at("02-01"), None, "video") for user in range(1000, 1500)
    ]
    full_dir = write_tables(
        tmp_path / "full", visits=visits + return_visits, purchases=orders
    )
    truncated_dir = write_tables(
        tmp_path / "cut", visits=visits, purchases=orders[:500]
    )
    for data_dir in (full_dir, truncated_dir):
        assert list(
            collect_as_pandas(lifetime_value_forecast(spark, data_dir)).forecast
        ) == pytest.approx([24.96] * 1000)


def test_categorical_encoding_has_no_collisions(spark):
    categories_df = spark.range(3000).select(
        col("id").cast("string").alias("kind"), (col("id") % 2 == 0).alias("y")
    )
    scored = collect_as_pandas(
        with_probability(
            train_classifier(categories_df, "y", [], ["kind"]), categories_df, "p"
        )
    )
    assert scored.p[scored.y].min() > scored.p[~scored.y].max()


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_sales_model_outperforms_linear_fit_on_critic_score(
    request, spark, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    titles = collect_as_pandas(game_sales_model(spark, data_dir, target=str(tmp_path)))
    assert np.isfinite(titles.predicted).all()
    log_sales_sql = """SELECT title_id, ln(sum(amount)::DOUBLE) AS actual FROM (SELECT DISTINCT * FROM game_sales)
                SEMI JOIN game_titles USING (title_id) GROUP BY ALL HAVING sum(amount) > 0"""
    expected_log_sales = {
        row["title_id"]: row["actual"] for row in run_sql(log_sales_sql, data_dir)
    }
    assert titles.dropna().set_index("title_id").actual.to_dict() == pytest.approx(
        expected_log_sales
    )
    fold_shares = titles.fold.value_counts(normalize=True).to_dict()
    assert fold_shares == pytest.approx(dict.fromkeys(range(1, 6), 0.2), abs=0.05)
    valid_scores_sql = """SELECT title_id, TRY_CAST(critic_score AS DOUBLE) AS score FROM game_titles
                      WHERE regexp_full_match(critic_score, ' *[0-9]+ *') AND score <= 100"""
    labeled = titles.dropna().merge(
        pd.DataFrame(run_sql(valid_scores_sql, data_dir)), how="left"
    )
    imputed_scores = labeled.score.fillna(labeled.score.mean())
    model_rmse = rmse(labeled.predicted - labeled.actual)
    assert model_rmse < rmse(
        np.polyval(np.polyfit(imputed_scores, labeled.actual, 1), imputed_scores)
        - labeled.actual
    )
    importance_report = index_by_key(stored(spark, tmp_path, "importance"), "attribute")
    assert importance_report["critic_score"]["rmse"] == pytest.approx(model_rmse)
    assert importance_report["critic_score"]["importance"] > 0


def test_ridge_predictions_are_out_of_fold(spark):
    def predict_by_fold(rows):
        df = spark.createDataFrame(rows, "fold int, kind string, x double, y double")
        model = FoldedRidge.fit(
            df,
            DesignMatrixSpec.of(
                df, {"kind": col("kind")}, {"x": col("x")}, "y", folds=2
            ),
        )
        return {
            row["fold"]: row["guess"] for row in model.predict(df, "guess").collect()
        }

    assert predict_by_fold(
        [(1, "a", 1.0, 5.0), (2, "b", None, -70.0)]
    ) == pytest.approx({1: -70, 2: 5})
    assert predict_by_fold([(1, "a", 1.0, 5.0), (2, "b", None, None)]) == pytest.approx(
        {1: None, 2: 5}
    )
    assert predict_by_fold([]) == {}


def test_ridge_fits_every_level_of_high_cardinality_feature(spark):
    level = floor(col("id") / 50)
    columns = {
        "fold": (col("id") % 5 + 1).cast("int"),
        "kind": level.cast("string"),
        "y": level % 2 * 10.0,
    }
    df = spark.range(150 * 50 - 10).withColumns(columns)
    model = FoldedRidge.fit(
        df, DesignMatrixSpec.of(df, {"kind": col("kind")}, {}, "y", folds=5)
    )
    assert (
        model.predict(df, "guess").where(F.abs(col("guess") - col("y")) > 1).isEmpty()
    )


def test_views_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    expected = index_by_key(
        run_reference_query("hourly_views_and_week_before", sample_dir),
        "os",
        "hour_start",
    )
    forecasts = index_by_key(
        hourly_views_forecast(spark, sample_dir), "os", "hour_start"
    )
    assert {key: row["actual"] for key, row in forecasts.items()} == {
        key: row["actual"] for key, row in expected.items()
    }
    forecast_rows = forecasts.values()
    naive_rmse = rmse([row["week_before"] - row["actual"] for row in expected.values()])
    assert rmse([row["forecast"] - row["actual"] for row in forecast_rows]) < naive_rmse
    assert all(
        0 <= row["lower"] <= row["forecast"] <= row["upper"] for row in forecast_rows
    )
    assert (
        0.8
        < mean(row["lower"] <= row["actual"] <= row["upper"] for row in forecast_rows)
        < 0.97
    )
    assert mean(row["upper"] - row["lower"] for row in forecast_rows) < 4 * naive_rmse
