"""Predict the kingdom of unclassified records from the scientific name alone.

Each branch of biology has its own conventions for genus and epithet suffixes and for author
citations. A naive Bayes model over word suffixes learns these, and trains in a single pass.
The model is a table that names are joined to, so it scales to any number of suffixes and kingdoms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specimill.functions import keys
from specimill.operators import specimens
from specimill.scratch import materialize

_TEST_SPLIT_MODULUS = 5
_SUFFIX_LENGTHS = [2, 3, 4, 5]
_SMOOTHING = 0.1


def labelled_names(occurrences_df: DataFrame) -> DataFrame:
    """Return each distinct name with its most frequent ``kingdom`` and its split, ``name_set``.

    The splits are unlabelled, test and train. Labelled names are assigned by a hash of the name,
    so the train/test split stays stable as the table grows.
    """
    label_counts_df = (
        specimens.current_rows(occurrences_df)
        .where(F.col("scientificname") != "")
        .groupBy("scientificname", "kingdom")
        .count()
    )
    label_sort_key = F.when(
        F.isnotnull("kingdom"), F.struct(-F.col("count"), "kingdom")
    )
    is_test = keys.salt(F.col("scientificname"), _TEST_SPLIT_MODULUS) == 0
    name_set = (
        F.when(F.isnull("kingdom"), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )
    return (
        label_counts_df.groupBy("scientificname")
        .agg(F.min(label_sort_key)["kingdom"].alias("kingdom"))
        .withColumn("name_set", name_set)
    )


def extract_suffix_features(name: Column) -> Column:
    """Return each word's suffixes, tagged by position: genus, epithet or any later word."""

    def extract_word_suffixes(word: Column, position: Column) -> Column:
        position_tag = F.least(position, F.lit(2)).cast("string")
        return F.transform(
            F.lit(_SUFFIX_LENGTHS),
            lambda length: F.concat(position_tag, F.right(word, length)),
        )

    words = F.split(F.trim(F.lower(F.coalesce(name, F.lit("")))), r"\s+")
    return F.flatten(F.transform(words, extract_word_suffixes))


def train(names_df: DataFrame) -> DataFrame:
    """Fit the model on ``scientificname`` and ``kingdom``, with one row per kingdom and suffix.

    ``weight`` is the likelihood ratio of the suffix (``ending``) to an unseen suffix, whose
    likelihood is the kingdom's ``floor``. These and the kingdom's ``prior`` are stored as logs
    scaled by 1e6 and rounded to integers, so their sums do not depend on aggregation order.
    """

    def to_scaled_log(value: Column) -> Column:
        return F.round(F.log(value) * 1e6).cast("bigint")

    suffixes_df = names_df.select(
        "kingdom", F.explode(_scientific_name_suffixes()).alias("ending")
    )
    counts_df = materialize(suffixes_df.groupBy("kingdom", "ending").count())
    smoothed_total = (
        F.sum("count") + _SMOOTHING * counts_df.select("ending").distinct().count()
    )
    floors_df = counts_df.groupBy("kingdom").agg(
        to_scaled_log(_SMOOTHING / smoothed_total).alias("floor")
    )
    priors_df = names_df.groupBy("kingdom").agg(
        to_scaled_log(F.count("*")).alias("prior")
    )
    weights_df = counts_df.withColumn(
        "weight", to_scaled_log(F.col("count") / _SMOOTHING + 1)
    ).drop("count")
    return weights_df.join(floors_df.join(priors_df, "kingdom"), "kingdom")


def predict(names_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add the ``predicted_kingdom`` of each ``scientificname``; null if the model is empty.

    The prediction is the most likely kingdom among those that share a suffix with the name,
    falling back to the majority class if there are none.
    """
    (majority_class,) = model_df.agg(
        F.min(F.struct(-F.col("prior"), "kingdom"))["kingdom"]
    ).first()
    suffixes_df = (
        names_df.select("scientificname")
        .distinct()
        .withColumn("endings", _scientific_name_suffixes())
    )
    predictions_df = (
        suffixes_df.selectExpr(
            "scientificname", "size(endings) AS size", "explode(endings) AS ending"
        )
        .join(model_df, "ending")
        .groupBy("scientificname", "kingdom")
        .agg(F.expr("sum(weight) + max(prior + size * floor)").alias("likelihood"))
        .groupBy("scientificname")
        .agg(
            F.min(F.struct(-F.col("likelihood"), "kingdom"))["kingdom"].alias(
                "predicted_kingdom"
            )
        )
    )
    prediction = F.coalesce("predicted_kingdom", F.lit(majority_class)).alias(
        "predicted_kingdom"
    )
    return names_df.join(predictions_df, "scientificname", "left").select(
        *names_df.columns, prediction
    )


def _scientific_name_suffixes() -> Column:
    return extract_suffix_features(F.col("scientificname"))


def accuracy(predictions_df: DataFrame) -> dict[str, float | None]:
    """Return the test set size, the model's accuracy and the majority-class baseline accuracy."""
    train_df = predictions_df.where("name_set = 'train'")
    majority_class = train_df.agg(F.mode("kingdom", deterministic=True)).first()[0]
    kingdom = F.col("kingdom")
    metrics_df = predictions_df.where("name_set = 'test'").agg(
        F.count("*").alias("test_names"),
        F.avg(kingdom.eqNullSafe(F.col("predicted_kingdom")).cast("int")).alias(
            "accuracy"
        ),
        F.avg(kingdom.eqNullSafe(majority_class).cast("int")).alias(
            "commonest_kingdom_accuracy"
        ),
    )
    return metrics_df.first().asDict()
