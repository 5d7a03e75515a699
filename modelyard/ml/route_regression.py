"""Linear trip duration model with a per-route intercept and a shared slope for distance.

The least-squares solution has a closed form in a few moments per route, so fitting is a single aggregation
with no iteration and no one-hot matrix. Moments from different sets of trips can be merged and subtracted,
which allows incremental training without rereading earlier trips.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.trips import ZONE_COLUMNS
from modelyard.ml.stages import ValueLookup, add_columns
from modelyard.session import checkpoint

MOMENTS_SCHEMA = """
    pu_location_id bigint, do_location_id bigint, trips bigint, mean_distance double, mean_duration double,
    distance_squares double, products double
"""

# Within-route distance variance (in square miles) below this threshold is treated as rounding error.
_MIN_RELATIVE_VARIANCE = 1e-12


def compute_route_moments(
    trips_df: DataFrame, duration_col: str = "duration"
) -> DataFrame:
    """Compute each route's trip count, means, and centered sums of squares and cross products."""
    return trips_df.groupBy(*ZONE_COLUMNS).agg(
        F.count("*").alias("trips"),
        F.avg("trip_distance").alias("mean_distance"),
        F.avg(duration_col).alias("mean_duration"),
        F.regr_sxx(duration_col, "trip_distance").alias("distance_squares"),
        F.regr_sxy(duration_col, "trip_distance").alias("products"),
    )


def negate_moments(moments_df: DataFrame) -> DataFrame:
    """Negate moments so that merging them subtracts the corresponding trips."""
    return moments_df.withColumns(
        {name: -F.col(name) for name in ("trips", "distance_squares", "products")}
    )


def merge_moments(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Merge partial moments into one row per route. A route's trip count may drop to zero."""
    route_window = Window.partitionBy(*ZONE_COLUMNS)
    trip_count = F.col("trips")
    pooled_means = {
        name: F.try_divide(
            F.sum(trip_count * F.col(f"mean_{name}")).over(route_window),
            F.sum(trip_count).over(route_window),
        )
        for name in ("distance", "duration")
    }
    distance_delta, duration_delta = (
        F.col(f"mean_{name}") - F.col(name) for name in pooled_means
    )
    return (
        existing_df.unionByName(changes_df)
        .withColumns(pooled_means)
        .groupBy(*ZONE_COLUMNS)
        .agg(
            F.sum(trip_count).alias("trips"),
            F.max("distance").alias("mean_distance"),
            F.max("duration").alias("mean_duration"),
            F.sum(
                F.col("distance_squares") + trip_count * distance_delta * distance_delta
            ).alias("distance_squares"),
            F.sum(
                F.col("products") + trip_count * distance_delta * duration_delta
            ).alias("products"),
        )
    )


def fit_from_moments(moments_df: DataFrame) -> PipelineModel:
    """Fit the least-squares model, which adds ``prediction``, ``slope`` and ``route_constant_known``.

    The slope is 0 if no route has two distinct distances. Unseen routes fall back to the unweighted
    mean of the route intercepts.
    """
    moments_df = checkpoint(moments_df.filter(F.col("trips") > 0))
    trip_count, sum_squares, sum_products, mean_distance, mean_duration = (
        moments_df.agg(
            F.sum("trips"),
            F.sum("distance_squares"),
            F.sum("products"),
            F.avg("mean_distance"),
            F.avg("mean_duration"),
        ).first()
    )
    if not trip_count:
        raise ValueError("There are no trips to train on.")
    slope = (
        sum_products / sum_squares
        if sum_squares > _MIN_RELATIVE_VARIANCE * trip_count
        else 0.0
    )
    intercept = (F.col("mean_duration") - slope * F.col("mean_distance")).alias(
        "route_constant"
    )
    return PipelineModel(
        [
            ValueLookup.of(
                moments_df.select(*ZONE_COLUMNS, intercept),
                ZONE_COLUMNS,
                default=mean_duration - slope * mean_distance,
            ),
            add_columns(
                {
                    "slope": f"{slope!r}D",
                    "prediction": f"route_constant + {slope!r}D * trip_distance",
                }
            ),
        ]
    )
