"""Predict passenger survival with a classifier trained on labelled passenger data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.models import survival
from tallymill.models.classifier import DEFAULT_REG_PARAM, Classifier
from tallymill.models.cross_validation import N_FOLDS
from tallymill.schemas import PASSENGERS
from tallymill.sources.csv import read_csv, write_csv
from tallymill.sources.tables import read_table, write_table
from tallymill.workspace import materialise

SCORING_LAYOUT = PASSENGERS.only(survival.KEY, "age", *survival.FORMULA.terms)
TRAINING_LAYOUT = PASSENGERS.only(*SCORING_LAYOUT.names, survival.FORMULA.label)
PREDICTIONS_LAYOUT = PASSENGERS.only(survival.KEY, survival.FORMULA.label)


def run(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str,
    n_folds: int = N_FOLDS,
    single_file: bool = True,
) -> None:
    """Pick a classifier by cross-validation and write ``PassengerId,Survived`` as CSV.

    Earlier output is replaced. A passenger who cannot be scored keeps a line, with an empty
    outcome.
    """
    cv = survival.build_cross_validation(
        read_table(spark, train_path, TRAINING_LAYOUT), n_folds
    )
    classifier = cv.best_classifier()
    print(
        f"Strength {classifier.strength:g} has the best mean area under ROC in {n_folds} folds"
    )
    scored = classifier.score(read_table(spark, test_path, SCORING_LAYOUT))
    predictions = scored.select(survival.KEY, "prediction").toDF(
        *PREDICTIONS_LAYOUT.headers
    )
    write_csv(predictions, output_path, single_file=single_file)


def review(spark: SparkSession, train_path: str) -> DataFrame:
    """Preview the imputed training data, then show and return a summary of each column."""
    passengers = read_table(spark, train_path, PASSENGERS)
    fill_values = survival.fit_fill_values(passengers)
    survival.prepare_passengers(passengers, fill_values).show(20)
    report = materialise(
        survival.describe_imputed_columns(passengers, fill_values), "training-report"
    )
    report.show()
    return report


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``run`` as ``passenger_id`` and ``survived`` columns."""
    return read_csv(spark, path, schema=PREDICTIONS_LAYOUT.schema)


def train(
    spark: SparkSession,
    train_path: str,
    model_path: str,
    strength: float = DEFAULT_REG_PARAM,
) -> None:
    """Fit the classifier once and save it with its imputation values and categories."""
    survival.fit(read_table(spark, train_path, TRAINING_LAYOUT), strength).save(
        spark, model_path
    )


def score(
    spark: SparkSession, model_path: str, test_path: str, output_path: str
) -> DataFrame:
    """Score passengers with a saved classifier and write their survival probabilities."""
    scored = Classifier.load(spark, model_path).score(
        read_table(spark, test_path, SCORING_LAYOUT)
    )
    return write_table(
        scored.select(survival.KEY, "scorable", "probability", "prediction"),
        output_path,
    )
