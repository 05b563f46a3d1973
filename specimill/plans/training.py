"""Train and save the classifier that predicts a kingdom from a scientific name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from specimill import files
from specimill.operators import kingdoms
from specimill.scratch import materialize


def train_kingdom_classifier(occurrences: DataFrame, output_path: str) -> DataFrame:
    """Train on the source names and write ``model`` and ``accuracy.json`` to ``output_path``.

    Returns every name with its prediction. The model is a Parquet table for ``kingdoms.predict``.
    """
    spark = occurrences.sparkSession
    files.require_absent(spark, output_path)
    names = materialize(kingdoms.labelled_names(occurrences))
    model = kingdoms.train(names.where("name_set = 'train'"))
    model.write.parquet(f"{output_path}/model")
    saved_model = spark.read.schema(model.schema).parquet(f"{output_path}/model")
    predictions = materialize(kingdoms.predict(names, saved_model))
    files.write_json(
        spark, f"{output_path}/accuracy.json", kingdoms.accuracy(predictions)
    )
    return predictions
