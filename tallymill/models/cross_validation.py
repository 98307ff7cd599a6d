"""Classifier cross-validation: regularisation strength tuning and out-of-fold scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.models.classifier import (
    DEFAULT_REG_PARAM,
    Classifier,
    TrainingSet,
    predicted_label,
    probability,
)
from tallymill.models.formula import Formula
from tallymill.models.imputation import FillRule
from tallymill.models.logistic import NO_FOLD, FitResults
from tallymill.operators.roc import area_under_roc

REG_PARAM_GRID = (0.1, 0.01)
N_FOLDS = 10


class CrossValidation:
    """K-fold cross-validation that assigns folds by hashing ``key``, so runs are reproducible."""

    def __init__(
        self,
        df: DataFrame,
        formula: Formula,
        key: str,
        fills: Sequence[FillRule] = (),
        n_folds: int = N_FOLDS,
        seed: int = 0,
    ) -> None:
        if n_folds < 2:
            raise ValueError(
                f"cross-validation needs at least two folds, not {n_folds}"
            )
        self._spark = df.sparkSession
        self._key = key
        self._n_folds = n_folds
        fold = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(n_folds)).cast("int")
        self._training = TrainingSet(df, formula, fills, fold)

    def compare(self, strengths: Sequence[float] = REG_PARAM_GRID) -> DataFrame:
        """Return the row count and held-out ``auc`` for each regularisation strength and fold.

        ``chosen`` marks the strength with the highest ``mean_auc``; ties go to the higher strength.
        """
        return self._compared(self._training.fit_all(strengths, range(self._n_folds)))

    def best_classifier(
        self, strengths: Sequence[float] = REG_PARAM_GRID
    ) -> Classifier:
        """Return the classifier fitted on all training rows with the strength ``compare`` selects.

        A full-data model per strength is fitted alongside the fold models, avoiding extra passes.
        """
        results = self._training.fit_all(strengths, range(NO_FOLD, self._n_folds))
        best_row = self._compared(results).filter("chosen").first()
        return self._training.classifier(results, best_row.strength)

    def out_of_fold_scores(self, strength: float = DEFAULT_REG_PARAM) -> DataFrame:
        """Return the out-of-fold ``probability`` and ``prediction`` for each training row."""
        formula = self._training.formula
        results = self._training.fit_all([strength], range(self._n_folds))
        passthrough_columns = [self._key, formula.label, "fold"]
        df = self._training.rows.select(*passthrough_columns, *formula.terms)
        return (
            self._training.encoding.with_sparse_features(df)
            .select(
                *passthrough_columns,
                probability(results.held_out_margin(strength)).alias("probability"),
            )
            .withColumn("prediction", predicted_label())
        )

    def _compared(self, results: FitResults) -> DataFrame:
        strengths = F.lit(results.strengths)
        margins = F.map_from_arrays(
            strengths, F.array(*map(results.held_out_margin, results.strengths))
        )
        scored = self._training.examples.select(
            "*", F.explode(margins).alias("strength", "margin")
        )
        auc_df = area_under_roc(
            scored, "margin", "label", ["strength", "fold"], "copies"
        )
        grid = self._spark.range(self._n_folds, numPartitions=1).select(
            F.col("id").cast("int").alias("fold"),
            F.explode(strengths).alias("strength"),
        )
        fold_metrics = grid.join(auc_df, ["strength", "fold"], "left").select(
            "strength",
            "fold",
            F.coalesce(F.col("n_pos") + F.col("n_neg"), F.lit(0)).alias("n_rows"),
            "auc",
        )
        # Sum in fold order so that equal AUCs produce identical floating-point means.
        mean_window = (
            Window.partitionBy("strength")
            .orderBy("fold")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        rank_window = Window.partitionBy("fold").orderBy(
            F.desc("mean_auc"), F.desc("strength")
        )
        return fold_metrics.withColumn(
            "mean_auc", F.avg("auc").over(mean_window)
        ).withColumn("chosen", F.row_number().over(rank_window) == 1)
