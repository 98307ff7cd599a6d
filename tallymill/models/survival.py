"""Passenger survival classifier based on sex, class, sibling count and port of embarkation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.models.classifier import DEFAULT_REG_PARAM, Classifier, TrainingSet
from tallymill.models.cross_validation import N_FOLDS, CrossValidation
from tallymill.models.formula import Formula
from tallymill.models.imputation import (
    FillRule,
    apply_fills,
    count_missing_values,
    fit_mean_fill,
)
from tallymill.operators.profiling import describe_categories, describe_columns

KEY = "passenger_id"
FORMULA = Formula.of(
    "survived ~ sex + pclass + sibsp + embarked",
    categorical=["sex", "pclass", "embarked"],
)
# Impute missing ports with the most common port of embarkation.
PORT_FILL = FillRule("embarked", "", "S")


def fit_fill_values(train: DataFrame) -> list[FillRule]:
    """Return rules that fill null or zero ages with the training mean and missing ports with ``S``."""
    return [fit_mean_fill(train, "age"), PORT_FILL]


def prepare_passengers(passengers: DataFrame, fill_rules: list[FillRule]) -> DataFrame:
    """Impute missing values and cast categorical features to strings for the classifier."""
    categorical_cols = {term: FORMULA.value(term) for term in FORMULA.categorical}
    return apply_fills(passengers, fill_rules).withColumns(categorical_cols)


def describe_imputed_columns(
    passengers: DataFrame, fill_rules: list[FillRule]
) -> DataFrame:
    """Profile each non-key column: imputed and missing counts, plus numeric or category stats."""
    imputed = prepare_passengers(passengers, fill_rules).drop(KEY)
    string_df = imputed.select(
        *(name for name, dtype in imputed.dtypes if dtype == "string")
    )
    n_categories = F.when(
        F.col("type") == "string", F.coalesce("n_categories", F.lit(0))
    )
    return (
        describe_columns(imputed)
        .join(count_missing_values(passengers, fill_rules), "column_name", "left")
        .join(describe_categories(string_df), "column_name", "left")
        .select(
            "column_name",
            F.coalesce("n_gaps", F.lit(0)).alias("n_filled"),
            (F.col("n_nulls") + F.col("n_empty")).alias("n_missing"),
            *(
                F.col(f"{stat}_number").alias(f"{stat}_value")
                for stat in ("min", "max", "mean")
            ),
            n_categories.alias("n_categories"),
            "top_category",
        )
    )


def fill_missing_ports(passengers: DataFrame) -> DataFrame:
    """Fill missing ports, the only imputation that affects a term in the formula."""
    return apply_fills(passengers, [PORT_FILL])


def training_rows(train: DataFrame) -> DataFrame:
    """Fill missing ports and keep passengers with a known label, sex, class and sibling count."""
    return FORMULA.training_rows(fill_missing_ports(train))


def fit(train: DataFrame, strength: float = DEFAULT_REG_PARAM) -> Classifier:
    """Fit a single classifier with the given regularisation strength."""
    return TrainingSet(train, FORMULA, fit_fill_values(train)).fit(strength)


def build_cross_validation(
    train: DataFrame, n_folds: int = N_FOLDS, seed: int = 0
) -> CrossValidation:
    """Split the training rows into cross-validation folds."""
    return CrossValidation(train, FORMULA, KEY, fit_fill_values(train), n_folds, seed)
