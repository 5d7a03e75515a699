"""Build feature vocabularies and sparse feature matrices from trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.dates import next_month, shift_month
from modelyard.functions.trips import ZONE_SOURCE_COLUMNS, ZONE_COLUMNS, route_feature
from modelyard.operators.encoding import fit_vocabulary, index_features, vectorize
from modelyard.operators.ordering import top_n_rows
from modelyard.operators.trips import (
    TRAIN_MONTH,
    filter_by_month,
    select_modeling_trips,
)
from modelyard.session import checkpoint, resolve_output_dir
from modelyard.sources.files import write_and_reload
from modelyard.sources.tables import read_table

# Output schemas of ``trip_feature_matrices``.
VOCABULARY_SCHEMA = "feature string, feature_index int"
MATRIX_SCHEMA = """
    split string, pu_location_id bigint, do_location_id bigint, width int, feature_indices array<int>,
    feature_values array<double>, duration double
"""


def route_feature_counts(trips: DataFrame) -> DataFrame:
    """Count trips per month and ``feature``, with one feature per route plus 'trip_distance'."""
    route_counts = (
        select_modeling_trips(trips).groupBy("file_month", *ZONE_COLUMNS).count()
    )
    feature = F.explode(F.array(route_feature(), F.lit("trip_distance"))).alias(
        "feature"
    )
    exploded_features = route_counts.select("file_month", feature, "count")
    return exploded_features.groupBy("file_month", "feature").agg(
        F.sum("count").alias("trip_count")
    )


def trip_route_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a route vocabulary for each month, and return each feature's name, index and frequency."""
    features = index_features(
        route_feature_counts(read_table(spark, data_dir, "trips")), ["file_month"]
    )
    return features.select("file_month", "feature", "feature_index", "trip_count")


def trip_period_pairs(
    spark: SparkSession, data_dir: str, shown_features: int = 5
) -> DataFrame:
    """Pair consecutive months as train/validation sets, and report matrix sizes and out-of-vocabulary routes."""
    features = checkpoint(route_feature_counts(read_table(spark, data_dir, "trips")))
    train = features.withColumnRenamed("file_month", "train_month")
    validation = features.withColumn(
        "train_month", shift_month(F.col("file_month"), -1)
    )
    # Every trip has a distance, so that feature's count equals the month's total trip count.
    total_trips = F.max(
        F.when(F.col("feature") == "trip_distance", F.col("trip_count"))
    )
    train_sizes = train.groupBy("train_month").agg(
        total_trips.alias("train_rows"), F.count("*").alias("feature_count")
    )
    first_features = (
        top_n_rows(train, ["feature"], shown_features, ["train_month"])
        .groupBy("train_month")
        .agg(F.sort_array(F.collect_list("feature")).alias("first_features"))
    )
    vocabulary = train.select("train_month", "feature", F.lit(True).alias("known"))
    unseen_trip_count = F.when(F.col("known").isNull(), F.col("trip_count"))
    validation_stats = (
        validation.join(vocabulary, ["train_month", "feature"], "left")
        .groupBy("train_month")
        .agg(
            total_trips.alias("validation_rows"),
            F.count(unseen_trip_count).alias("unseen_routes"),
            F.sum(unseen_trip_count).alias("unseen_rows"),
        )
    )
    return (
        train_sizes.join(first_features, "train_month")
        .join(validation_stats, "train_month", "left")
        .fillna(0)
        .select(
            "train_month",
            shift_month(F.col("train_month"), 1).alias("validation_month"),
            "train_rows",
            "validation_rows",
            "feature_count",
            "first_features",
            "unseen_routes",
            "unseen_rows",
        )
    )


def trip_feature_matrices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_month: str = TRAIN_MONTH,
    numeric_zones: bool = False,
) -> DataFrame:
    """Write sparse features for ``train_month`` and the next month, fitting the vocabulary on ``train_month`` only.

    Zones are one-hot encoded, or treated as numeric features if ``numeric_zones`` is set.
    """
    output_root = resolve_output_dir(spark, output_dir)
    trips = select_modeling_trips(read_table(spark, data_dir, "trips"))
    categorical_features = []
    numeric_features = {"trip_distance": F.col("trip_distance")}
    for zone_column, feature_name in ZONE_SOURCE_COLUMNS.items():
        if numeric_zones:
            numeric_features[feature_name] = F.col(zone_column)
        else:
            categorical_features.append(
                F.concat(F.lit(f"{feature_name}="), F.col(zone_column).cast("string"))
            )
    fitted_vocabulary = fit_vocabulary(
        filter_by_month(trips, train_month),
        categorical_features,
        list(numeric_features),
    )
    vocabulary = write_and_reload(fitted_vocabulary, f"{output_root}/trip_vocabulary")
    split = F.when(F.col("file_month") == train_month, "train").otherwise("validation")
    train_validation_trips = trips.filter(
        F.col("file_month").isin(train_month, next_month(train_month))
    )
    matrix = vectorize(
        train_validation_trips, vocabulary, categorical_features, numeric_features
    ).select(
        split.alias("split"),
        *ZONE_COLUMNS,
        "width",
        "feature_indices",
        "feature_values",
        "duration",
    )
    return write_and_reload(
        matrix, f"{output_root}/trip_features", partition_by=["split"]
    )
