"""Predict the power class from reported measures, for vehicles missing from the catalogue."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carstrata.functions.classify import POWER_CLASSES, TOP_POWER_CLASS, power_class
from carstrata.models.holdout import is_train, split_role
from carstrata.schemas import FEED_MEASURES
from carstrata.storage.scratch import materialize

_OUTPUT_COLUMNS = ("id", "split_role", "known_class", "predicted_class")
# Declaring the classes saves Spark a pass to count them, and allows some to be absent from the training set.
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "vals": list(POWER_CLASSES)}}


def predict_power_classes(records: DataFrame, specs: DataFrame) -> DataFrame:
    """Train a decision tree and return ``split_role``, ``known_class`` and ``predicted_class`` for each reported id."""
    vehicles = materialize(_build_vehicle_features(records, specs)).withColumn(
        "features", array_to_vector("figures")
    )
    train = vehicles.filter(is_train())
    if train.isEmpty():
        return vehicles.withColumn("predicted_class", F.lit(TOP_POWER_CLASS)).select(
            *_OUTPUT_COLUMNS
        )
    classes = F.lit(list(POWER_CLASSES))
    label = (F.array_position(classes, F.col("known_class")) - 1.0).alias(
        "label", metadata=_LABEL_METADATA
    )
    classifier = DecisionTreeClassifier(
        maxDepth=5, maxBins=64, seed=0, probabilityCol="", rawPredictionCol=""
    )
    predictions = classifier.fit(train.select("features", label)).transform(vehicles)
    return predictions.withColumn(
        "predicted_class", classes[F.col("prediction").cast("int")]
    ).select(*_OUTPUT_COLUMNS)


def _build_vehicle_features(records: DataFrame, specs: DataFrame) -> DataFrame:
    # Entry errors and placeholders are either far too large or non-positive, so the minimum positive value is reliable.
    # Missing measures are filled with 0, which the tree can distinguish from any real value.
    features = F.array(
        *(
            F.zeroifnull(F.min(F.when(F.col(name) > 0, F.col(name))))
            for name in FEED_MEASURES
        )
    )
    vehicles = (
        records.filter(F.isnotnull("id")).groupBy("id").agg(features.alias("figures"))
    )
    power_by_id = (
        specs.filter(F.isnotnull("potenza_cv"))
        .groupBy("id")
        .agg(F.max("potenza_cv").alias("potenza_cv"))
    )
    labels = power_by_id.select("id", power_class().alias("known_class"))
    return vehicles.join(labels, "id", "left").withColumn(
        "split_role", split_role("known_class", "unknown")
    )
