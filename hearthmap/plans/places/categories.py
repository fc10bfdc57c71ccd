"""Classification of places into categories by name."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    col,
    collect_set,
    get,
    isnull,
    lit,
    lower,
    sort_array,
    trim,
    upper,
    when,
)

from hearthmap.functions.text import is_filled, words
from hearthmap.operators.joins import lookup
from hearthmap.scratch import materialize
from hearthmap.sources.inputs import Inputs
from hearthmap.sources.tables import Outputs

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_HASH_FEATURES = 2**16
SMOOTHING = 0.1


def predict_place_category(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_one_in: int = 5,
) -> DataFrame:
    """Predict a category for places without a known one, using naive Bayes on their name tokens.

    Labeled places whose id is a multiple of ``holdout_one_in`` are held out from training and scored
    to evaluate the model. Writes the ``category_predictions`` and ``category_accuracy`` tables.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    category_groups = inputs["category_groups"]
    named_places = inputs.spread("places").filter(is_filled(trim("name")))
    is_holdout = col("id") % holdout_one_in == 0
    role = (
        when(isnull("is_group"), "unlabeled")
        .when(is_holdout, "holdout")
        .otherwise("training")
    )
    places = materialize(
        lookup(
            named_places,
            category_groups.selectExpr("category", "true AS is_group"),
            "category",
            "left",
        ).select(
            "id",
            role.alias("role"),
            "category",
            array_distinct(words(upper(lower("name")))).alias("words"),
        )
    )
    classified = _classify(
        places.filter("role != 'training'"),
        places.filter("role = 'training'"),
        category_groups,
    )
    predictions = outputs.table("category_predictions").replace(
        classified.select("id", "role", "category", "predicted_category", "confidence")
    )
    outputs.table("category_accuracy").replace(
        predictions.filter("role = 'holdout'").selectExpr(
            "count(*) AS held_out",
            "avg(int(predicted_category = category)) AS accuracy",
        )
    )
    return predictions


def _classify(
    places: DataFrame, training_df: DataFrame, category_groups: DataFrame
) -> DataFrame:
    """Add ``predicted_category`` and ``confidence``.

    Without training data, falls back to the alphabetically first category with confidence 0.
    """
    classes = training_df.agg(sort_array(collect_set("category"))).first()[0]
    if not classes:
        default_category = category_groups.agg(F.min("category")).scalar()
        return places.withColumns(
            {"predicted_category": default_category, "confidence": lit(0.0)}
        )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    label = array_position(lit(classes), col("category")) - 1
    model = Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=SMOOTHING)]).fit(
        training_df.withColumn("label", label)
    )
    return model.transform(places).withColumns(
        {
            "predicted_category": get(lit(classes), col("prediction").cast("int")),
            "confidence": array_max(vector_to_array(col("probability"))),
        }
    )
