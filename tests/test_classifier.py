"""Test the classifier against a full-batch Newton's method reference and a pyspark.ml pipeline."""

import math
import re
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RFormula
from pyspark.sql import functions as F

from tallymill.jobs import survival as survival_job
from tallymill.models import survival
from tallymill.models.classifier import Classifier, TrainingSet
from tallymill.models.formula import Encoding, Formula, category_index
from tallymill.models.imputation import apply_fills, fit_mean_fill
from tallymill.operators.calibration import build_calibration_table
from tallymill.plans import passengers, streams
from tallymill.schemas import PASSENGERS
from tallymill.sources.csv import write_csv
from tallymill.sources.tables import from_values, load_table
from tests.comparison import assert_same_rows, run_sql

TEST_ROWS_SQL = """
    SELECT passenger_id, sex, pclass::VARCHAR AS pclass, sibsp::DOUBLE AS sibsp,
           coalesce(nullif(embarked, ''), 'S') AS embarked
    FROM passengers_test
"""


class ReferenceModel:
    """Reference L2-regularised logistic regression, fitted with NumPy on unaggregated rows."""

    def __init__(self, train, strength):
        self.categories = {}
        for term in ("sex", "pclass", "embarked"):
            counts = train[term].value_counts()
            ranked = sorted((-n, category.encode()) for category, n in counts.items())
            self.categories[term] = [category.decode() for _, category in ranked]
        self.design = self.features(train)
        self.labels = train.survived.to_numpy(float)
        x = self.design.to_numpy()
        self.ridge = strength * x.var(axis=0, ddof=1)
        self.weights = np.zeros(x.shape[1])
        for _ in range(25):
            probs = sigmoid(x @ self.weights)
            gradient = x.T @ (probs - self.labels) / len(x) + self.ridge * self.weights
            hessian = x.T * (probs * (1 - probs)) @ x / len(x) + np.diag(self.ridge)
            self.weights -= np.linalg.solve(hessian, gradient)

    def features(self, df):
        one_hot_columns = {
            f"{term}={category}": df[term] == category
            for term, categories in self.categories.items()
            for category in categories[:-1]
        }
        return pd.DataFrame(
            {**one_hot_columns, "sibsp": df.sibsp, "intercept": 1}
        ).astype(float)

    def cost(self, weights):
        margins = self.design.to_numpy() @ weights
        log_loss = np.mean(np.logaddexp(0, margins) - self.labels * margins)
        return log_loss + self.ridge @ weights**2 / 2

    def probabilities(self, df):
        return sigmoid(self.features(df) @ self.weights)

    def scorable_probabilities(self, df):
        is_scorable = df.sibsp.notna()
        for term, categories in self.categories.items():
            is_scorable &= df[term].isin(categories)
        return self.probabilities(df[is_scorable])


def sigmoid(margins):
    return np.exp(-np.logaddexp(0, -margins))


def area_under_roc(scores, labels):
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def index_by_passenger(table):
    return (
        table.to_pandas().set_index("passenger_id", verify_integrity=True).sort_index()
    )


def training_rows(data_dir):
    return index_by_passenger(run_sql(passengers.TRAINING_ROWS_SQL, data_dir)).astype(
        {"pclass": str}
    )


def reference_test_probabilities(data_dir, strength=0.01):
    test_df = index_by_passenger(run_sql(TEST_ROWS_SQL, data_dir))
    return ReferenceModel(training_rows(data_dir), strength).scorable_probabilities(
        test_df
    )


def matches_confident_predictions(predicted, probabilities):
    is_confident = (probabilities - 0.5).abs() > 0.005
    return (
        predicted.index.equals(is_confident.index)
        and (predicted == (probabilities > 0.5))[is_confident].all()
    )


@pytest.fixture(params=["typical_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("text", ["y", "y ~", "y ~ a + a", "y ~ a:b", "~ a", "y ~ y"])
def test_malformed_formulas_are_rejected(text):
    with pytest.raises(ValueError, match="expected"):
        Formula.of(text)


def test_imputation_mean_includes_zeros(spark):
    ages_df = from_values(spark, [4.0, 0.0, None], "age", "double")
    assert_same_rows(
        apply_fills(ages_df, [fit_mean_fill(ages_df, "age")]), [(4.0,), (2.0,), (2.0,)]
    )


def test_high_cardinality_feature_is_encoded_fitted_and_scored(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(120_000).selectExpr("id % 60000 AS kind", "int(id % 3 = 0) AS y")
    training_set = TrainingSet(df, Formula.of("y ~ kind", ["kind"]))
    [features] = (
        training_set.encoding.with_features(df.limit(1)).select("features").first()
    )
    assert (len(features), sum(features)) == (59_999, 1)
    model = training_set.fit()
    assert model.coefficients(spark).count() == 60_000
    assert model.score(df).where("prediction = y").count() >= 119_998


@pytest.mark.usefixtures("as_if_large")
def test_category_index_and_one_hot_encoding_use_same_order(spark):
    df = spark.range(1500).selectExpr("id % 1000 AS kind")
    formula = Formula.of("y ~ kind", ["kind"])
    ranked = sorted(map(str, range(500))) + sorted(map(str, range(500, 1000)))
    assert_same_rows(
        category_index(df, formula).select("category", "category_index", "has_slot"),
        [(category, index, index < 999) for index, category in enumerate(ranked)],
    )
    encoding = Encoding.learn(df, formula)
    values = [int(ranked[0]), int(ranked[998]), int(ranked[999]), -1, None]
    assert_same_rows(
        encoding.with_features(from_values(spark, values, "kind", "int")),
        [
            (value, [float(str(value) == category) for category in ranked[:-1]])
            for value in values
        ],
    )


def test_calibration_table_bins_probabilities(spark):
    rows = [(0.0, 0), (0.2, 1), (0.25, 0), (0.75, 1), (1.0, 1), (None, 1)]
    scored_df = spark.createDataFrame(rows, "probability double, y int")
    assert_same_rows(
        build_calibration_table(scored_df, "y", n_bands=4),
        [(0, 2, 0.1, 0.5), (1, 1, 0.25, 0.0), (3, 2, 0.875, 1.0)],
    )


def test_calibration_covers_every_training_row(spark, odd_dir):
    bins = passengers.survival_calibration(spark, odd_dir).toPandas()
    train_df = training_rows(odd_dir)
    assert bins.n_rows.sum() == len(train_df)
    assert bins.n_rows @ bins.observed_rate == pytest.approx(train_df.survived.sum())
    assert (bins.predicted_rate // 0.1 == bins.band).all()


def test_coefficients_minimise_loss(spark, data_dir):
    reference = ReferenceModel(training_rows(data_dir), 0.01)
    coefficients = dict(
        passengers.survival_model_coefficients(spark, data_dir).collect()
    )
    assert set(coefficients) == set(reference.design.columns)
    weights = np.array([coefficients[term] for term in reference.design.columns])
    assert reference.cost(weights) == pytest.approx(
        reference.cost(reference.weights), rel=1e-4
    )


def test_fit_on_aggregated_rows_matches_spark_ml_pipeline(spark, small_dir):
    train_df = load_table(spark, small_dir, "passengers_train")
    prepared_df = survival.training_rows(train_df).withColumn(
        "pclass", F.col("pclass").cast("string")
    )
    stages = [
        RFormula(formula="survived ~ sex + pclass + sibsp + embarked"),
        LogisticRegression(maxIter=10, regParam=0.1),
    ]
    pipeline = Pipeline(stages=stages).fit(prepared_df)
    spark_ml_model = pipeline.stages[-1]
    coefficients = dict(
        survival.fit(train_df, strength=0.1).coefficients(spark).collect()
    )
    attr_groups = (
        pipeline.transform(prepared_df)
        .schema["features"]
        .metadata["ml_attr"]["attrs"]
        .values()
    )
    feature_names = {
        attr["idx"]: attr["name"].replace("_", "=")
        for group in attr_groups
        for attr in group
    }
    # After ten iterations, both fits are still a few millionths away from their shared optimum.
    assert [
        coefficients["intercept"],
        *(coefficients[feature_names[index]] for index in sorted(feature_names)),
    ] == pytest.approx(
        [spark_ml_model.intercept, *spark_ml_model.coefficients], abs=1e-5
    )


def test_each_fold_is_scored_by_model_trained_on_other_folds(spark, data_dir):
    train_df = training_rows(data_dir)
    scores = index_by_passenger(
        passengers.survival_out_of_fold_scores(spark, data_dir).toArrow()
    )
    report = passengers.survival_cross_validation(spark, data_dir).toPandas()
    assert scores.survived.equals(train_df.survived)
    assert (scores.prediction == (scores.probability > 0.5)).all()
    assert len(report.drop_duplicates(["strength", "fold"])) == len(report) == 20

    for row in report.itertuples():
        held_out = scores.fold == row.fold
        expected = ReferenceModel(train_df[~held_out], row.strength).probabilities(
            train_df[held_out]
        )
        assert row.n_rows == held_out.sum()
        assert row.n_rows == pytest.approx(
            len(train_df) / 10, abs=1.2 * math.sqrt(len(train_df))
        )
        assert row.auc == pytest.approx(
            area_under_roc(expected, train_df.survived[held_out]), abs=0.01
        )
        if row.strength == 0.01:
            assert (scores.probability[held_out] - expected).abs().mean() < 0.002
    assert np.allclose(
        report.mean_auc, report.groupby("strength").auc.transform("mean")
    )
    assert report.chosen.equals(report.mean_auc == report.mean_auc.max())


def test_empty_input_reports_all_folds_and_selects_stronger_regularisation(
    spark, empty_dir
):
    assert_same_rows(
        passengers.survival_cross_validation(spark, empty_dir),
        [(s, fold, 0, None, None, s == 0.1) for s in (0.1, 0.01) for fold in range(10)],
    )


def test_saved_model_scores_match_reference(spark, data_dir):
    expected = reference_test_probabilities(data_dir)
    scores = index_by_passenger(
        passengers.survival_saved_model_scoring(spark, data_dir).toArrow()
    )
    scored_df = scores[scores.scorable]
    assert (
        len(scored_df)
        < len(scores)
        == load_table(spark, data_dir, "passengers_test").count()
    )
    assert scores[~scores.scorable][["probability", "prediction"]].isna().all(axis=None)
    assert (scored_df.probability - expected).abs().mean() < 0.002
    assert matches_confident_predictions(scored_df.prediction, expected)


def test_streaming_predictions_match_reference(spark, data_dir):
    predicted = index_by_passenger(
        streams.stream_passenger_scoring(spark, data_dir).toArrow()
    )
    assert matches_confident_predictions(
        predicted.survived, reference_test_probabilities(data_dir)
    )


def test_classifier_round_trips_through_save_and_load(spark, odd_dir, tmp_path):
    classifier = survival.fit(load_table(spark, odd_dir, "passengers_train"))
    classifier.save(spark, str(tmp_path))
    loaded = Classifier.load(spark, str(tmp_path))
    assert replace(loaded, categories=None) == replace(classifier, categories=None)
    assert_same_rows(loaded.categories, classifier.categories)


@pytest.mark.parametrize(
    ("rows", "chance"),
    [
        ([(1, "a", 3)], 1.0),
        ([(0, "a", 3), (0, "b", 3)], 0.0),
        ([(0, "a", 3), (1, "a", 3), (1, "a", 3), (1, "a", 3)], 0.75),
        ([], None),
    ],
    ids=["one row", "one label", "constant terms", "no rows"],
)
@pytest.mark.parametrize("text", ["y ~ kind + size", "y ~ kind"])
def test_degenerate_training_sets_give_finite_models(spark, rows, chance, text):
    schema = "y int, kind string, size int"
    model = TrainingSet(
        spark.createDataFrame(rows, schema), Formula.of(text, ["kind"])
    ).fit()
    assert math.isfinite(model.intercept)
    assert (
        model.coefficients(spark)
        .where("term <> 'intercept' AND coefficient <> 0")
        .isEmpty()
    )
    scored_row = model.score(spark.createDataFrame([(None, "a", 3)], schema)).first()
    assert scored_row.probability == pytest.approx(chance)


def test_survival_job_outputs_one_row_per_edge_case_passenger(spark, odd_dir):
    predicted = index_by_passenger(
        passengers.passenger_survival_job(spark, odd_dir).toArrow()
    ).survived
    assert len(predicted) == load_table(spark, odd_dir, "passengers_test").count()
    assert any(
        matches_confident_predictions(
            predicted.dropna(), reference_test_probabilities(odd_dir, strength)
        )
        for strength in (0.1, 0.01)
    )


def test_survival_job_runs_end_to_end_on_csv_files(spark, data_dir, tmp_path, capsys):
    train_path, test_path, output_path = (
        str(tmp_path / name) for name in ("train", "test", "output")
    )
    for name, path in [
        ("passengers_train", train_path),
        ("passengers_test", test_path),
    ]:
        write_csv(load_table(spark, data_dir, name).toDF(*PASSENGERS.headers), path)
    write_csv(spark.range(3), output_path)
    survival_job.run(spark, train_path, test_path, output_path)

    [output_file] = (tmp_path / "output").glob("[!.]*")
    header, *lines = output_file.read_text().splitlines()
    assert header == "PassengerId,Survived"
    assert len(lines) == load_table(spark, data_dir, "passengers_test").count()
    predicted = index_by_passenger(
        survival_job.read_predictions(spark, output_path).toArrow()
    ).survived
    strength = float(
        re.search(r"Strength (\S+) has the best", capsys.readouterr().out)[1]
    )
    assert matches_confident_predictions(
        predicted.dropna(), reference_test_probabilities(data_dir, strength)
    )
