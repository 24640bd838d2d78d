"""Tests for model fitting, persistence and evaluation against dense NumPy solutions and `pyspark.ml`."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from quickhook.functions.expressions import derive
from quickhook.jobs import train
from quickhook.models import regression
from quickhook.models.bundle import Models
from quickhook.models.forest import Forest, ForestSettings
from quickhook.models.inputs import (
    CATEGORIES,
    CHANGE_FORMULA,
    FEATURES,
    LINEAR_RUNS_FORMULA,
    WIN_FORMULA,
    Formula,
)
from quickhook.models.linear import LinearModel
from quickhook.models.stored_forest import StoredForest
from quickhook.plans import models as queries
from tests.support import assert_same_rows, column, create_dataframe


@pytest.fixture(scope="module")
def table(spark, sample_sql):
    return spark.createDataFrame(
        sample_sql.defined("training_table_build")
    ).checkpoint()


@pytest.fixture(scope="module")
def complete(sample_sql):
    return sample_sql.defined("training_table_build").to_pandas().dropna()


def build_design_matrix(pdf, formula, levels_pdf=None):
    """Build the design matrix, with columns in the order used to drop collinear terms."""
    terms = {term: pdf[term.split(":")].prod(axis=1) for term in formula.numbers}
    for category in formula.categories:
        levels = sorted((pdf if levels_pdf is None else levels_pdf)[category].unique())
        terms |= {f"{category}={level}": pdf[category] == level for level in levels[1:]}
    return pd.DataFrame({"intercept": 1.0, **dict(sorted(terms.items()))}).astype(float)


def fit_dense_least_squares(pdf):
    design = build_design_matrix(pdf, LINEAR_RUNS_FORMULA)
    independent_terms = []
    for term in design:
        if np.linalg.matrix_rank(design[[*independent_terms, term]]) > len(
            independent_terms
        ):
            independent_terms.append(term)
    estimates, (rss,), *_ = np.linalg.lstsq(design[independent_terms], pdf.runs_scored)
    variances = (
        rss
        / (len(pdf) - len(independent_terms))
        * np.linalg.inv(
            design[independent_terms].T @ design[independent_terms]
        ).diagonal()
    )
    return pd.DataFrame(
        {"estimate": estimates, "std_error": np.sqrt(variances)}, independent_terms
    ).reindex(design.columns)


def compute_dense_runs_errors(train_pdf, test_pdf):
    predicted = build_design_matrix(
        test_pdf, LINEAR_RUNS_FORMULA, train_pdf
    ) @ fit_dense_least_squares(train_pdf).estimate.fillna(0)
    runs = test_pdf.runs_scored
    mse = ((runs - predicted) ** 2).mean()
    baseline_mse = ((runs - train_pdf.runs_scored.mean()) ** 2).mean()
    return (
        len(train_pdf),
        len(test_pdf),
        baseline_mse**0.5,
        mse**0.5,
        1 - mse / runs.var(ddof=0),
    )


def test_least_squares_matches_dense_solution(sample, complete):
    train_pdf = complete[complete.game_year == 2020]
    actual = (
        queries.runs_linear_fit(sample.spark, sample.folder)
        .toPandas()
        .set_index("term")
        .rename_axis(None)
    )
    assert set(actual.pop("n_rows")) == {len(train_pdf)}
    pd.testing.assert_frame_equal(
        actual, fit_dense_least_squares(train_pdf), rtol=1e-8, atol=1e-10
    )


def test_collinear_terms_are_dropped_in_name_order(table):
    collinear_exprs = {
        "days_rest": "5",
        "n_games_last_5": "0",
        "platoon": "2 * n_batters - score_diff",
        "p_throws": "stand",
    }
    df = derive(table, **collinear_exprs).dropna()
    model = regression.fit(df, LINEAR_RUNS_FORMULA)
    dropped_terms = [
        term for term, estimate in model.estimates.items() if estimate is None
    ]
    assert dropped_terms == ["days_rest", "n_games_last_5", "score_diff", "stand=R"]
    actual = pd.DataFrame({"estimate": model.estimates, "std_error": model.std_errors})
    pd.testing.assert_frame_equal(
        actual, fit_dense_least_squares(df.toPandas()), rtol=1e-8, atol=1e-10
    )


def test_exact_fit_has_no_standard_errors_and_empty_input_has_no_estimates(spark):
    df = create_dataframe(spark, [(0.0, 1.0), (2.0, 5.0)], x="double", y="double")
    formula = Formula("y", ["x"], categories=())
    model = regression.fit(df, formula)
    assert model.estimates == pytest.approx({"intercept": 1, "x": 2})
    assert model.std_errors == {"intercept": None, "x": None}
    assert regression.fit(df.where("x > 9"), formula).estimates == {
        "intercept": None,
        "x": None,
    }


@pytest.mark.parametrize(
    "formula", [WIN_FORMULA, CHANGE_FORMULA], ids=["win", "change"]
)
def test_logistic_fit_matches_spark_ml_when_optimum_is_finite(spark, table, formula):
    df = table.dropna().where(
        "stand IN ('L', 'R') AND state RLIKE '^[012].00' AND inning BETWEEN 5 AND 9"
    )
    plays_pdf = df.toPandas()
    design = build_design_matrix(plays_pdf, formula).drop(columns="intercept")
    assembled_df = VectorAssembler(
        inputCols=list(design), outputCol="features"
    ).transform(spark.createDataFrame(design.assign(label=plays_pdf[formula.label])))
    expected = GeneralizedLinearRegression(family="binomial", tol=1e-10).fit(
        assembled_df.checkpoint()
    )
    terms = [*design, "intercept"]
    model = regression.fit(df, formula)
    assert model.estimates == pytest.approx(
        dict(zip(terms, [*expected.coefficients, expected.intercept])), abs=2e-4
    )
    assert model.std_errors == pytest.approx(
        dict(zip(terms, expected.summary.coefficientStandardErrors)), rel=1e-3
    )


@pytest.mark.parametrize(
    ("labels", "least_loss"),
    [([0, 0, 0, 1, 1, 1], np.log(2) / 3), ([0, 0, 1, 1, 1, 1], 0), ([1] * 6, 0)],
    ids=["partly", "wholly", "constant"],
)
def test_logistic_fit_reaches_minimum_loss_under_separation(spark, labels, least_loss):
    df = create_dataframe(
        spark, list(zip("aabbcc", labels)) * 50, level="string", y="int"
    )
    model = regression.fit(df, Formula("y", (), ["level"], logistic=True))
    (loss,) = (
        model.with_prediction(df, "p")
        .selectExpr("avg(-ln(IF(y = 1, p, 1 - p)))")
        .first()
    )
    assert loss == pytest.approx(least_loss, abs=1e-8)


@pytest.mark.parametrize(
    ("query", "formula"),
    [(queries.win_model_fit, WIN_FORMULA), (queries.change_model_fit, CHANGE_FORMULA)],
)
def test_fit_converges_to_zero_gradient_on_small_dirty_dataset(
    league, league_sql, query, formula
):
    pdf = league_sql.defined("training_table_build").to_pandas()
    pdf = pdf.dropna(subset=None if formula is WIN_FORMULA else "batter_woba")
    design = build_design_matrix(pdf, formula)
    actual = query(league.spark, league.folder).toPandas().set_index("term")
    assert (list(actual.index), set(actual.n_rows)) == (list(design), {len(pdf)})
    probabilities = np.exp(-np.logaddexp(0, -design @ actual.estimate.fillna(0)))
    assert (
        np.abs(design.T @ (pdf[formula.label] - probabilities)).max() / len(pdf) < 1e-5
    )


def test_convergence_failure_raises_and_publishes_nothing(
    league, tmp_path, monkeypatch
):
    monkeypatch.setattr(regression, "MAX_PASSES", 1)
    with pytest.raises(regression.ConvergenceError):
        train.train_and_publish(
            league, str(tmp_path), settings=ForestSettings(n_trees=1, max_depth=1)
        )
    assert not (tmp_path / "models").exists()


def test_linear_model_round_trips_and_ignores_unseen_levels(spark, tmp_path):
    estimates = {
        "intercept": 1.0,
        "x": 2.0,
        "x:z": -1.0,
        "z": None,
        "hand=it's=a:b": 10.0,
    }
    model = LinearModel(
        estimates,
        False,
        dict.fromkeys(estimates, 0.5),
        {"hand": ["L", "it's=a:b"]},
        n_rows=9,
    )
    model.save(spark, str(tmp_path))
    assert LinearModel.load(spark, str(tmp_path)) == model
    inputs = [(1, 1, "it's=a:b"), (2, 3, "new"), (3, None, "L"), (4, 1, None)]
    df = create_dataframe(spark, inputs, x="int", z="int", hand="string")
    assert column(model.with_prediction(df, "y"), "y", "x") == [12.0, -1.0, None, None]


def test_invalid_stored_models_are_rejected(league):
    with pytest.raises(ValueError, match="no stored model named runs"):
        LinearModel.from_terms(league["model_terms"], "runs")
    with pytest.raises(ValueError, match="can't be a feature"):
        LinearModel({"1) + (2": 1.0}, logistic=True).prediction()
    with pytest.raises(ValueError, match="nodes"):
        StoredForest.from_nodes(league["model_trees"].where("false"))


def test_forest_round_trips_and_scores_unseen_levels(spark, table, tmp_path):
    forest = Forest.fit(
        table.dropna().where("inning < 9"), ForestSettings(n_trees=3, max_depth=4)
    )
    forest.save(spark, f"{tmp_path}/runs")
    loaded = Forest.load(spark, f"{tmp_path}/runs")
    assert loaded.levels == forest.levels
    assert (list(loaded.levels), loaded.levels["inning"]) == (
        list(CATEGORIES),
        list("12345678"),
    )
    df = derive(
        table.dropna(),
        state="IF(inning = 2, 'new', state)",
        platoon="IF(inning = 3, NULL, platoon)",
    )
    predictions_df = loaded.with_prediction(df, "runs")
    assert_same_rows(predictions_df, forest.with_prediction(df, "runs"), tolerance=0)
    assert predictions_df.where("(runs IS NULL) <> (inning = 3)").isEmpty()


def test_forest_predictions_stay_in_label_range_and_beat_mean_baseline(
    league, league_sql
):
    predictions_pdf = queries.runs_forest_fit(league.spark, league.folder).toPandas()
    assert len(predictions_pdf) == len(
        league_sql.defined("training_table_build").drop_null()
    )
    assert predictions_pdf.pred_runs.between(
        predictions_pdf.runs_scored.min(), predictions_pdf.runs_scored.max()
    ).all()
    assert (
        (predictions_pdf.pred_runs - predictions_pdf.runs_scored) ** 2
    ).mean() < predictions_pdf.runs_scored.var(ddof=0)


def test_both_runs_models_beat_mean_baseline_on_holdout_season(sample, complete):
    expected = compute_dense_runs_errors(
        *(complete[complete.game_year == season] for season in (2020, 2021))
    )
    assert tuple(
        queries.runs_linear_holdout(sample.spark, sample.folder).first()
    ) == pytest.approx(expected, rel=1e-9)
    forest_metrics = queries.runs_forest_holdout(sample.spark, sample.folder).first()
    assert tuple(forest_metrics)[:3] == pytest.approx(expected[:3])
    assert forest_metrics.rmse < 0.9 * forest_metrics.baseline_rmse


@pytest.mark.parametrize(
    "query", [queries.win_model_holdout, queries.change_model_holdout]
)
def test_classifiers_beat_constant_baseline_on_holdout_season(sample, complete, query):
    metrics = query(sample.spark, sample.folder).first()
    assert [metrics.n_train, metrics.n_test] == list(
        complete.groupby("game_year").size()
    )
    assert metrics.log_loss < 0.85 * metrics.baseline_log_loss


def test_backtest_covers_every_season_except_first(league):
    backtest_pdf = (
        queries.walk_forward_backtest(league.spark, league.folder)
        .toPandas()
        .sort_values("game_year")
    )
    assert list(backtest_pdf.game_year) == [2020, 2021, 2022, 2023]
    assert list(backtest_pdf.n_train[1:]) == list(
        (backtest_pdf.n_train + backtest_pdf.n_test)[:-1]
    )


def test_feature_importance_ranks_all_features_with_base_out_state_in_top_three(sample):
    ranked = column(
        queries.forest_feature_importance(sample.spark, sample.folder),
        "feature",
        "rank",
    )
    assert sorted(ranked) == sorted(FEATURES) and "state" in ranked[:3]


def test_training_job_publishes_models_that_beat_mean_baseline(
    league, league_sql, tmp_path
):
    report = {
        row.model_name: row
        for row in train.train_and_publish(league, str(tmp_path)).collect()
    }
    pdf = league_sql.defined("training_table_build").to_pandas()
    for name, dropna_subset in (
        ("win", None),
        ("runs", None),
        ("change", "batter_woba"),
    ):
        train_pdf = pdf.dropna(subset=dropna_subset)
        assert report[name].n_rows == len(train_pdf)
        assert report[name].label_mean == pytest.approx(
            train_pdf[train.LABELS[name]].mean()
        )
        assert report[name].train_loss < report[name].baseline_loss
    assert sorted(path.name for path in (tmp_path / "holdout").iterdir()) == [
        "linear_runs",
        "win",
    ]
    models = Models.load(league.spark, f"{tmp_path}/models")
    assert models.win.levels == models.runs.levels
