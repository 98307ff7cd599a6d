"""Regularised logistic regression on the terms of a formula."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import all_true, total
from tallymill.models.formula import (
    Encoding,
    Formula,
    count_categories,
    join_category_lookup,
    slot_order,
)
from tallymill.models.imputation import FillRule, apply_fills
from tallymill.models.logistic import NO_FOLD, FitResults, fit_model_grid
from tallymill.sources.stored import SnapshotTable
from tallymill.workspace import materialise

DEFAULT_REG_PARAM = 0.01
MAX_ITERATIONS = 10


def probability(margin: Column) -> Column:
    """Return the probability of label 1: the sigmoid of the intercept plus weighted features."""
    return 1 / (1 + F.exp(-margin))


def predicted_label() -> Column:
    """Return 1 if ``probability`` exceeds 0.5, otherwise 0. Nulls are preserved."""
    return (F.col("probability") > 0.5).cast("int")


def open_classifier_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Open a classifier's table: its category rows plus one JSON document for all other state."""
    schema = "feature string, category string, has_slot boolean, weight double, document string"
    return SnapshotTable(spark, path, schema)


@dataclass(frozen=True)
class Classifier:
    """A fitted model with imputation values, categories and coefficients on the original scale.

    ``weights`` holds the coefficients of the numeric terms. ``categories`` has columns ``feature``,
    ``category``, ``has_slot`` and ``weight``. Categories without a one-hot slot have weight 0.
    """

    formula: Formula
    fills: Sequence[FillRule]
    strength: float
    intercept: float
    weights: Mapping[str, float]
    categories: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load the latest version of the classifier saved at ``path``."""
        model_df = open_classifier_table(spark, path).read()
        metadata_row = model_df.filter(F.isnotnull("document")).first()
        if metadata_row is None:
            raise FileNotFoundError(f"no classifier is stored at {path}")
        formula, fills, *model_params = json.loads(metadata_row.document)
        categories = model_df.filter(F.isnull("document")).drop("document")
        return cls(
            Formula(**formula),
            [FillRule(*fill) for fill in fills],
            *model_params,
            categories,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier as a new version at ``path``."""
        metadata = [
            asdict(self.formula),
            self.fills,
            self.strength,
            self.intercept,
            self.weights,
        ]
        metadata_df = _create_single_row_df(
            spark, F.lit(json.dumps(metadata)).alias("document")
        )
        model_df = self.categories.unionByName(metadata_df, allowMissingColumns=True)
        open_classifier_table(spark, path).replace(model_df)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return one ``coefficient`` per ``term``: intercept, numeric terms and one-hot slots."""
        numeric_coefs = {"intercept": self.intercept, **self.weights}
        coef_map = F.map_from_arrays(
            F.lit(list(numeric_coefs)), F.lit(list(numeric_coefs.values()))
        )
        encoded_categories = self.categories.filter("has_slot")
        return _create_single_row_df(
            spark, F.explode(coef_map).alias("term", "coefficient")
        ).union(
            encoded_categories.select(F.concat_ws("=", "feature", "category"), "weight")
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Impute missing values and add ``scorable``, ``probability`` and ``prediction``.

        A row with a missing term or an unseen category is not scorable and gets nulls. ``df`` may
        be a streaming DataFrame.
        """
        formula = self.formula
        contributions = [F.col(f"_weight_{term}") for term in formula.categorical]
        contributions += [
            weight * formula.value(term) for term, weight in self.weights.items()
        ]
        margin = self.intercept + total(contributions)
        scorable = all_true(map(formula.is_present, formula.terms)) & margin.isNotNull()
        positive_prob = F.when(scorable, probability(margin))
        return (
            join_category_lookup(
                apply_fills(df, self.fills), formula, self.categories, "weight"
            )
            .select(
                *df.columns,
                scorable.alias("scorable"),
                positive_prob.alias("probability"),
            )
            .withColumn("prediction", predicted_label())
        )


class TrainingSet:
    """Training data aggregated to a count per distinct combination of fold, terms and label.

    The input is scanned once. All subsequent fits use the combinations as weighted sparse vectors,
    which produces the same model at a fraction of the cost when most terms are categorical.

    ``fold`` is an optional expression that assigns each row a zero-based fold index, so that models
    can be fitted with one fold held out. That fold is also excluded when learning the categories.
    """

    def __init__(
        self,
        df: DataFrame,
        formula: Formula,
        fills: Sequence[FillRule] = (),
        fold: Column | None = None,
    ) -> None:
        self.formula = formula
        self.fills = list(fills)
        self.rows = formula.training_rows(apply_fills(df, fills)).withColumn(
            "fold", F.lit(0) if fold is None else fold
        )
        combinations = self.rows.groupBy("fold", formula.label, *formula.terms)
        self._counted = materialise(
            combinations.agg(F.count("*").alias("_copies")), "combinations"
        )
        self.encoding = Encoding.learn(self._counted, formula, "_copies")

    @cached_property
    def examples(self) -> DataFrame:
        """Weighted sparse examples: ``fold``, ``label``, ``copies``, ``places`` and ``values``."""
        label = F.col(self.formula.label).cast("int").alias("label")
        encoded = self.encoding.with_sparse_features(self._counted)
        columns = "fold", label, F.col("_copies").alias("copies"), "places", "values"
        return materialise(encoded.select(*columns), "examples")

    def fit(self, strength: float = DEFAULT_REG_PARAM) -> Classifier:
        """Minimise the mean log loss plus ``strength / 2`` times the squared L2 norm of the
        coefficients, each scaled by its feature's sample standard deviation. The intercept is not
        regularised.
        """
        return self.classifier(self.fit_all([strength], [NO_FOLD]), strength)

    def fit_all(
        self, strengths: Sequence[float], held_out_folds: Sequence[int]
    ) -> FitResults:
        """Like ``fit``, but fit one model per strength and held-out fold in shared data passes."""
        if not strengths or len(set(strengths)) < len(strengths):
            raise ValueError(
                f"expected one or more distinct strengths, got {strengths}"
            )
        folds = list(held_out_folds)
        has_slot = np.ones((len(folds), self.encoding.n_places), bool)
        for fold, feature_index in self._rarest_categories(folds).collect():
            has_slot[folds.index(fold), feature_index] = False
        return fit_model_grid(self.examples, strengths, folds, has_slot, MAX_ITERATIONS)

    def classifier(self, results: FitResults, strength: float) -> Classifier:
        """Return the model in ``results`` that was trained on all folds with the given strength."""
        model_index = results.strengths.index(strength), results.left_out_folds.index(
            NO_FOLD
        )
        weights = results.weights[model_index]
        has_slot = results.has_slot[model_index[1]]
        weights_df = self.rows.sparkSession.createDataFrame(
            pa.table(
                {
                    "place": np.arange(len(weights)),
                    "has_slot": has_slot,
                    "weight": weights,
                }
            )
        )
        categories = (
            self.encoding.placed_categories().join(weights_df, "place").drop("place")
        )
        numeric_weights = {
            term: float(weights[self.encoding.first_place(term)])
            for term in self.formula.terms
            if term not in self.formula.categorical
        }
        intercept = float(results.intercepts[model_index])
        return Classifier(
            self.formula,
            self.fills,
            strength,
            intercept,
            numeric_weights,
            materialise(categories),
        )

    def _rarest_categories(self, held_out_folds: list[int]) -> DataFrame:
        """Return the dropped category's feature index (``place``) per ``left_out`` fold and term."""
        replicated = self._counted.withColumn(
            "left_out", F.explode(F.lit(held_out_folds))
        )
        train = replicated.filter(F.col("fold") != F.col("left_out"))
        return (
            count_categories(train, self.formula, ["left_out"], "_copies")
            .groupBy("left_out", "feature")
            .agg(F.max(slot_order())["category"].alias("category"))
            .join(self.encoding.placed_categories(), ["feature", "category"])
            .select("left_out", "place")
        )


def _create_single_row_df(spark: SparkSession, column: Column) -> DataFrame:
    return spark.range(1, numPartitions=1).select(column)
