"""Student segmentation for academic advising."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count_if,
    greatest,
    lit,
    log,
    sqrt,
    stddev_pop,
    when,
)

from rollbook.functions.grading import is_fail, is_graded, mean_points
from rollbook.plans.dimensions import enrollment_rows, inner_join_dimensions
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.scratch import materialize_with_metrics

_PROFILE_COLUMNS = ("student_id", "graded_rows", "gpa", "grade_spread", "fail_share")
_MAX_ITERATIONS = 1000
_MAX_FIT_ATTEMPTS = 3


def student_segments(
    spark: SparkSession, source: Source, *, segments: int = 5
) -> DataFrame:
    """Cluster graded students by performance, consistency and number of grades.

    Runs k-means on four standardized features: GPA, grade standard deviation, fail rate and log
    grade count. Segment 1 has the lowest mean GPA.
    """
    features = [
        F.col("gpa"),
        F.col("grade_spread"),
        F.col("fail_share"),
        log("graded_rows"),
    ]
    profiles, metrics = materialize_with_metrics(
        _build_profiles(open_records(spark, source)),
        means=array(*(avg(feature) for feature in features)),
        spreads=array(
            *(when(F.min(col) < F.max(col), stddev_pop(col)) for col in features)
        ),
    )
    if not any(metrics["spreads"]):
        return profiles.withColumn("segment", lit(1))
    scaled_features = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(
            features, metrics["means"], metrics["spreads"], strict=True
        )
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    predictions = _fit_kmeans(features_df, segments).transform(features_df)
    cluster_gpas = predictions.groupBy("prediction").agg(avg("gpa").alias("gpa"))
    cluster_order = lit(
        [
            row.prediction
            for row in cluster_gpas.orderBy("gpa", "prediction").take(segments)
        ]
    )
    return predictions.select(
        *_PROFILE_COLUMNS,
        array_position(cluster_order, F.col("prediction")).cast("int").alias("segment"),
    )


def _build_profiles(records: Records) -> DataFrame:
    points = F.col("quality_point")
    count = F.count("*")
    # Sums of half points are exact, so the standard deviation does not depend on row order.
    variance_numerator = greatest(
        count * F.sum(points * points) - F.sum(points) * F.sum(points), lit(0.0)
    )
    profiles = (
        enrollment_rows(records, "grade")
        .filter(is_graded())
        .groupBy("student_id")
        .agg(
            count.alias("graded_rows"),
            mean_points().alias("gpa"),
            (sqrt(variance_numerator) / count).alias("grade_spread"),
            (count_if(is_fail()) / count).alias("fail_share"),
        )
    )
    return inner_join_dimensions(profiles, records, "student").select(*_PROFILE_COLUMNS)


def _fit_kmeans(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=0.01
        ).fit(features_df)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise ArithmeticError(
                f"the segments did not settle in {_MAX_ITERATIONS} iterations"
            )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model
