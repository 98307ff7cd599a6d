"""Streaming survival predictions for passenger records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymill.models import survival
from tallymill.models.classifier import Classifier, open_classifier_table
from tallymill.schemas import PASSENGERS
from tallymill.sources.folders import Folder
from tallymill.streaming.job import StreamJob

OUTPUT_LAYOUT = PASSENGERS.only(
    survival.KEY, survival.FORMULA.label, *survival.FORMULA.terms
)


class PassengerScoring(StreamJob):
    """Append each passenger once to ``folder/output``, under ``outcome=scored`` with a prediction
    or under ``outcome=set_aside`` if a feature is missing or unknown.

    Spark's file sink logs the files of each committed batch, so retries do not create duplicates.
    """

    input_layout = PASSENGERS

    def __init__(self, spark: SparkSession, folder: str, train: DataFrame) -> None:
        """Fit the classifier on ``train``, unless ``folder`` already contains a saved model."""
        super().__init__(spark, folder)
        self._output = Folder(spark, f"{folder}/output")
        self._output.create()
        model_path = f"{folder}/model"
        if open_classifier_table(spark, model_path).version() < 0:
            survival.fit(train).save(spark, model_path)
        self.classifier = Classifier.load(spark, model_path)

    def result(self) -> DataFrame:
        return self._written("scored").select(survival.KEY, survival.FORMULA.label)

    def set_aside(self) -> DataFrame:
        """Return the passengers who could not be scored, with their features."""
        return self._written("set_aside").select(survival.KEY, *survival.FORMULA.terms)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        outcome = (
            F.when(F.col("scorable"), "scored").otherwise("set_aside").alias("outcome")
        )
        output_df = (
            self.classifier.score(stream)
            .withColumn(survival.FORMULA.label, F.col("prediction"))
            .select(*OUTPUT_LAYOUT.names, outcome)
        )
        return (
            output_df.writeStream.format("parquet")
            .partitionBy("outcome")
            .option("path", self._output.path)
        )

    def _written(self, outcome: str) -> DataFrame:
        df = self.spark.read.schema(f"{OUTPUT_LAYOUT.schema}, outcome string").parquet(
            self._output.path
        )
        return df.filter(F.col("outcome") == outcome)
