"""Feature, classifier and evaluation queries over ``passengers_train`` and ``passengers_test``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs import survival as survival_job
from tallymill.models import survival
from tallymill.models.formula import Encoding, category_index, find_scoring_errors
from tallymill.models.survival import FORMULA, KEY
from tallymill.operators.calibration import build_calibration_table
from tallymill.operators.cleaning import conform_to_schema
from tallymill.operators.roc import compare_scores, roc_curve
from tallymill.sources.tables import load_table, table_path
from tallymill.workspace import new_workspace_path

TRAVELLER_COLUMN_MAPPING = (
    ("passenger_id", "traveller_id", "bigint"),
    ("full_name", "traveller_name", "string"),
    ("embarked", "port", "string"),
    ("pclass", "travel_class", "string"),
    ("survived", "label", "double"),
    ("fare", "whole_fare", "int"),
)
NUMERIC_COLUMNS = ("age", "fare", "parch", "pclass", "sibsp")

TRAINING_ROWS_SQL = """
    SELECT * REPLACE (coalesce(nullif(embarked, ''), 'S') AS embarked) FROM passengers_train
    WHERE survived IN (0, 1) AND sex <> '' AND pclass IS NOT NULL AND sibsp IS NOT NULL
"""


def _load_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "passengers_train")


def rename_and_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast six passenger columns to match the traveller schema."""
    return conform_to_schema(_load_train(spark, data_dir), TRAVELLER_COLUMN_MAPPING)


TRAVELLERS_SQL = """
    SELECT passenger_id AS traveller_id, full_name AS traveller_name, embarked AS port,
           pclass::VARCHAR AS travel_class, survived::DOUBLE AS label,
           try_cast(trunc(fare) AS INT) AS whole_fare
    FROM passengers_train
"""


def survival_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed survival rate by sex, class and port."""
    return (
        survival.training_rows(_load_train(spark, data_dir))
        .groupBy(*FORMULA.categorical)
        .agg(F.count("*").alias("n_passengers"), F.sum("survived").alias("n_survived"))
        .withColumn("survival_rate", F.col("n_survived") / F.col("n_passengers"))
    )


SURVIVAL_RATES_SQL = f"""
    SELECT sex, pclass, embarked, count(*) AS n_passengers,
           count(*) FILTER (survived = 1) AS n_survived, avg(survived) AS survival_rate
    FROM ({TRAINING_ROWS_SQL}) GROUP BY ALL
"""


def passenger_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return age, port and class for both datasets, with imputation fit on training data only."""
    train = _load_train(spark, data_dir)
    test = load_table(spark, data_dir, "passengers_test")
    combined = train.withColumn("dataset", F.lit("train")).unionByName(
        test.withColumn("dataset", F.lit("test"))
    )
    imputed = survival.prepare_passengers(combined, survival.fit_fill_values(train))
    return imputed.select("dataset", KEY, "age", "embarked", "pclass")


FILLED_PASSENGERS_SQL = """
    SELECT dataset, passenger_id,
           coalesce(nullif(age, 0), (SELECT avg(age) FROM passengers_train)) AS age,
           coalesce(nullif(embarked, ''), 'S') AS embarked, pclass::VARCHAR AS pclass
    FROM (SELECT 'train' AS dataset, * FROM passengers_train
          UNION ALL SELECT 'test', * FROM passengers_test)
"""


def passenger_training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile training columns after imputation: imputed/missing counts and range or categories."""
    return survival_job.review(spark, table_path(data_dir, "passengers_train"))


TRAINING_COLUMNS_SQL = """
    WITH filled AS (
        SELECT * REPLACE (
                   coalesce(nullif(age, 0), (SELECT avg(age) FROM passengers_train)) AS age,
                   coalesce(nullif(embarked, ''), 'S') AS embarked, pclass::VARCHAR AS pclass),
               [if(age <> 0, '', 'age'), if(embarked <> '', '', 'embarked')] AS gaps
        FROM passengers_train
    )
""" + " UNION ALL ".join(
    [f"""
        SELECT '{name}' AS column_name, count(*) FILTER ('{name}' IN gaps) AS n_filled,
               count(*) - count({name}) AS n_missing, min(number) AS min_value,
               max(number) AS max_value, avg(number) AS mean_value, NULL::BIGINT AS n_categories,
               NULL::VARCHAR AS top_category
        FROM (SELECT *, if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL) AS number FROM filled)
        """ for name in ("survived", "age", "sibsp", "parch", "fare")]
    + [f"""
        SELECT '{name}', count(*) FILTER ('{name}' IN gaps), count(*) - count(nullif({name}, '')),
               NULL, NULL, NULL, count(DISTINCT nullif({name}, '')),
               (SELECT {name} FROM filled WHERE {name} <> ''
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
        FROM filled
        """ for name in ("pclass", "full_name", "sex", "ticket", "cabin", "embarked")]
)


def passenger_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoding index and training row count of each sex, class and port category."""
    return category_index(survival.training_rows(_load_train(spark, data_dir)), FORMULA)


CATEGORY_INDEX_SQL = f"""
    SELECT feature, category, count(*) AS n_rows,
           (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INT
               AS category_index,
           category_index + 1 < count(*) OVER (PARTITION BY feature) AS has_slot
    FROM (SELECT unnest(['sex', 'pclass', 'embarked']) AS feature,
                 unnest([sex, pclass::VARCHAR, embarked]) AS category
          FROM ({TRAINING_ROWS_SQL}))
    GROUP BY feature, category
"""


def passenger_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and encoded feature vector for each training passenger."""
    train = survival.training_rows(_load_train(spark, data_dir))
    encoded = Encoding.learn(train, FORMULA).with_features(train)
    return encoded.select(
        KEY, F.col(FORMULA.label).cast("double").alias("label"), "features"
    )


FEATURE_VECTORS_SQL = f"""
    WITH slots AS (
        SELECT feature, list(category ORDER BY category_index) AS names
        FROM ({CATEGORY_INDEX_SQL}) WHERE has_slot GROUP BY feature
    ), passengers AS (
        SELECT *, (SELECT names FROM slots WHERE feature = 'sex') AS sexes,
               (SELECT names FROM slots WHERE feature = 'pclass') AS classes,
               (SELECT names FROM slots WHERE feature = 'embarked') AS ports
        FROM ({TRAINING_ROWS_SQL})
    )
    SELECT passenger_id, survived::DOUBLE AS label,
           flatten([[(x = sex)::DOUBLE FOR x IN sexes],
                    [(x = pclass::VARCHAR)::DOUBLE FOR x IN classes],
                    [sibsp::DOUBLE],
                    [(x = embarked)::DOUBLE FOR x IN ports]]) AS features
    FROM passengers
"""


def passenger_scoring_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or unseen feature values that prevent test passengers from being scored."""
    train = survival.training_rows(_load_train(spark, data_dir))
    test = survival.fill_missing_ports(load_table(spark, data_dir, "passengers_test"))
    return find_scoring_errors(train, test, FORMULA, KEY)


SCORING_ERRORS_SQL = f"""
    WITH cells AS (
        SELECT passenger_id, unnest(['sex', 'pclass', 'sibsp', 'embarked']) AS feature,
               unnest([nullif(sex, ''), pclass::VARCHAR, sibsp::VARCHAR,
                       coalesce(nullif(embarked, ''), 'S')]) AS category
        FROM passengers_test
    )
    SELECT passenger_id, feature, if(category IS NULL, 'missing', 'unseen') AS problem,
           category AS found_value
    FROM cells ANTI JOIN ({CATEGORY_INDEX_SQL}) USING (feature, category)
    WHERE feature <> 'sibsp' OR category IS NULL
"""


def survival_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each numeric column as a univariate predictor of survival."""
    return compare_scores(_load_train(spark, data_dir), NUMERIC_COLUMNS, FORMULA.label)


SCORE_AUC_SQL = " UNION ALL ".join(f"""
    SELECT '{score}' AS score_name, count(*) FILTER (survived = 1) AS n_pos,
           count(*) FILTER (survived = 0) AS n_neg,
           (sum(mid_rank * survived) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
    FROM (SELECT survived,
                 rank() OVER (ORDER BY {score}) + (count(*) OVER (PARTITION BY {score}) - 1) / 2
                     AS mid_rank
          FROM passengers_train WHERE survived IN (0, 1) AND isfinite({score}))
    """ for score in NUMERIC_COLUMNS)


def survival_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, TPR and FPR for predicting survival at each fare threshold."""
    return roc_curve(_load_train(spark, data_dir), "fare", FORMULA.label)


FARE_ROC_CURVE_SQL = """
    SELECT DISTINCT fare AS threshold,
           (sum(survived) OVER dearer)::BIGINT AS true_pos,
           (sum(1 - survived) OVER dearer)::BIGINT AS false_pos,
           (sum(survived) OVER ())::BIGINT - true_pos AS false_neg,
           (sum(1 - survived) OVER ())::BIGINT - false_pos AS true_neg,
           true_pos / nullif(true_pos + false_neg, 0) AS tpr,
           false_pos / nullif(false_pos + true_neg, 0) AS fpr
    FROM passengers_train WHERE survived IN (0, 1) AND isfinite(fare)
    WINDOW dearer AS (ORDER BY fare DESC)
"""


def survival_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's intercept and named coefficients; positive values favour survival."""
    return survival.fit(_load_train(spark, data_dir)).coefficients(spark)


def survival_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ROC AUC on each of ten folds for two regularisation strengths and flag the best."""
    return survival.build_cross_validation(_load_train(spark, data_dir)).compare()


def survival_out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold score for each training passenger."""
    return survival.build_cross_validation(
        _load_train(spark, data_dir)
    ).out_of_fold_scores()


def survival_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed survival across ten bins of out-of-fold probabilities."""
    return build_calibration_table(
        survival_out_of_fold_scores(spark, data_dir), FORMULA.label
    )


def survival_saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, then load it and score the test passengers."""
    work_dir = new_workspace_path(spark, "survival-model")
    survival_job.train(
        spark, table_path(data_dir, "passengers_train"), f"{work_dir}/model"
    )
    return survival_job.score(
        spark,
        f"{work_dir}/model",
        table_path(data_dir, "passengers_test"),
        f"{work_dir}/scores",
    )


def passenger_survival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a classifier by cross-validation, write its predictions as CSV, and read them back."""
    output_path = new_workspace_path(spark, "survival-predictions")
    train_path, test_path = (
        table_path(data_dir, name) for name in ("passengers_train", "passengers_test")
    )
    survival_job.run(spark, train_path, test_path, output_path)
    return survival_job.read_predictions(spark, output_path)
