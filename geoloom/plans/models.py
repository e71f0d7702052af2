"""Machine learning models for clustering the data and imputing missing values.

The train/test split uses the last character of each labelled row's id, so it is deterministic across runs.
Test labels never leak into training.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoloom.functions.geometry import has_vertices, num_vertices
from geoloom.functions.measures import area, length
from geoloom.operators.clustering import k_means
from geoloom.operators.keyed import balanced_join
from geoloom.plans import inputs
from geoloom.runtime.staging import stage

log = logging.getLogger(__name__)

TEST_ID_ENDINGS = ("0", "1", "2")

# Default predictions for when the training set is empty.
FALLBACK_SPEED_LIMIT = 50.0
FALLBACK_HOME_SCORE = 0.5

_METRES_PER_DEGREE = 111_195


def observation_site_clusters(
    spark: SparkSession, data_dir: str, centres: int = 32
) -> DataFrame:
    """Cluster the distinct feeder locations with k-means to find centres for reporting zones."""
    sites = (
        inputs.read_located_observations(spark, data_dir)
        .select(*inputs.POSITION_COLUMNS)
        .distinct()
    )
    return k_means(sites.toDF("x", "y"), centres)


def speed_limit_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every road's speed limit by ridge regression on its target-encoded class, log length and straightness.

    Logs the root-mean-square error on the test set.
    """
    segments = inputs.table(spark, data_dir, "road_segments").withColumn(
        "known_limit", F.expr(inputs.MAX_SPEED_SQL)
    )
    diagonal_sql = "hypot(geometry.xmax - geometry.xmin, geometry.ymax - geometry.ymin)"
    roads = stage(
        inputs.decode_features(segments.drop("speed_limits"))
        .withColumns(
            {"split": _assign_split("known_limit"), "length": length("geometry")}
        )
        .selectExpr(
            "id",
            "known_limit",
            "split",
            "struct(class) AS kind",
            f"coalesce(log1p(length * {_METRES_PER_DEGREE}), 0) AS size",
            f"coalesce(try_divide({diagonal_sql}, length), 1) AS straightness",
        ),
        mean=F.expr("avg(IF(split = 'train', known_limit, NULL))"),
    )
    if roads.metrics["mean"] is None:
        predictions = roads.frame.withColumn("prediction", F.lit(FALLBACK_SPEED_LIMIT))
    else:
        class_means = stage(
            roads.frame.filter("split = 'train'")
            .groupBy("kind")
            .agg(F.avg("known_limit").alias("usual"))
        )
        encoded_df = balanced_join(roads.frame, class_means, ["kind"], "left").fillna(
            {"usual": roads.metrics["mean"]}
        )
        features_df = encoded_df.withColumn(
            "features", array_to_vector(F.array("usual", "size", "straightness"))
        )
        regressor = LinearRegression(
            labelCol="known_limit", regParam=0.05, solver="normal"
        )
        predictions = regressor.fit(features_df.filter("split = 'train'")).transform(
            features_df
        )

    rmse = F.expr(
        "sqrt(avg(IF(split = 'test', pow(predicted_limit - known_limit, 2), NULL)))"
    )
    result = stage(
        predictions.selectExpr(
            "id", "known_limit", "split", "prediction AS predicted_limit"
        ),
        error=rmse,
    )
    log.info(
        "Root-mean-square error of speed limits on the test rows: %s",
        result.metrics["error"],
    )
    return result.frame


def residential_building_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each building is residential, using a random forest on its footprint and height.

    Logs the accuracy on the test set.
    """
    footprints = inputs.decode_features(
        inputs.table(spark, data_dir, "buildings")
    ).filter(has_vertices("geometry"))
    feature_array = F.array(
        F.col("area"),
        F.expr(f"coalesce(try_divide(area, pow({length.sql('geometry')}, 2)), 0)"),
        num_vertices("geometry"),
        F.expr("IF(abs(height) < double('inf'), height, -1)"),
    )
    buildings = stage(
        footprints.withColumn("area", area("geometry")).select(
            "id",
            F.col("class").isin(*inputs.HOME_CLASSES).alias("is_home"),
            _assign_split("class").alias("split"),
            feature_array.alias("measures"),
        ),
        labels=F.expr("collect_set(IF(split = 'train', is_home, NULL))"),
    )
    labels = buildings.metrics["labels"]
    if len(labels) < 2:
        scored_df = buildings.frame.withColumn(
            "home_score", F.lit(float(labels[0]) if labels else FALLBACK_HOME_SCORE)
        )
    else:
        model_cols = {
            "features": array_to_vector("measures"),
            "label": F.expr("double(is_home)"),
        }
        features_df = buildings.frame.withColumns(model_cols)
        classifier = RandomForestClassifier(
            numTrees=16,
            maxDepth=5,
            maxBins=128,
            minInstancesPerNode=10,
            featureSubsetStrategy="all",
            seed=1,
        )
        predictions = classifier.fit(features_df.filter("split = 'train'")).transform(
            features_df
        )
        scored_df = predictions.withColumn(
            "home_score", vector_to_array("probability")[1]
        )

    accuracy = F.expr("avg(IF(split = 'test', double(predicted_home = is_home), NULL))")
    output_cols = (
        "id",
        "is_home",
        "split",
        "home_score",
        "home_score >= 0.5 AS predicted_home",
    )
    result = stage(scored_df.selectExpr(*output_cols), accuracy=accuracy)
    log.info(
        "Accuracy of the home classifier on the test rows: %s",
        result.metrics["accuracy"],
    )
    return result.frame


def _assign_split(label_col: str) -> Column:
    is_test_sql = f"right(id, 1) IN ({', '.join(map(repr, TEST_ID_ENDINGS))})"
    return F.expr(
        f"CASE WHEN {label_col} IS NULL THEN 'unknown' WHEN {is_test_sql} THEN 'test' ELSE 'train' END"
    )
