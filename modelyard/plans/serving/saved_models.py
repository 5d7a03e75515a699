"""List exported models and backtest them on historical trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.numeric import improvement_pct
from modelyard.operators.metrics import regression_metric_exprs
from modelyard.operators.reshape import aggregate_columns
from modelyard.operators.saved_models import load_models, model_catalog
from modelyard.operators.trips import select_modeling_trips
from modelyard.sources.tables import read_table


def saved_model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the saved models with their metadata, and flag the model to deploy for each kind."""
    return model_catalog(read_table(spark, data_dir, "saved_models")).select(
        "model_dir",
        "kind",
        "model_name",
        "model_version",
        "run_id",
        "rmse",
        "trained_at",
        "is_deployed",
    )


def saved_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every month with every saved model in one pass, using the oldest model as the comparison baseline."""
    models = load_models(read_table(spark, data_dir, "saved_models"))
    if not models:
        raise LookupError("There are no saved models to test.")
    trips = select_modeling_trips(read_table(spark, data_dir, "trips"))
    metrics_by_model = {}
    for index, model in enumerate(models):
        trips = model.score(trips, f"minutes_{index}")
        metrics_by_model[model.model_dir] = regression_metric_exprs(
            F.col("duration"), F.col(f"minutes_{index}")
        )
    baseline_rmse = metrics_by_model[models[0].model_dir]["rmse"]

    def build_agg_exprs(model_dir: str) -> dict[str, Column]:
        metrics = metrics_by_model[model_dir]
        improvement = improvement_pct(metrics["rmse"], baseline_rmse, F.lit(True))
        return {
            "trip_count": F.count("*"),
            "mae": metrics["mae"],
            "rmse": metrics["rmse"],
            "improvement_pct": improvement,
        }

    report = aggregate_columns(
        trips, list(metrics_by_model), build_agg_exprs, ["file_month"], "model_dir"
    )
    return report.select(
        "model_dir", "file_month", "trip_count", "mae", "rmse", "improvement_pct"
    )
