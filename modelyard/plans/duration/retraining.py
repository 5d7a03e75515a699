"""Monitor the serving model month by month and replace it when the retraining policy triggers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.dates import utc_now
from modelyard.functions.sampling import holdout_split
from modelyard.functions.trips import MODEL_INPUT_COLUMNS
from modelyard.ml.duration import MODEL_NAME, TrainingSet, rmse_of
from modelyard.ml.model_registry import ModelRegistry
from modelyard.ml.run_log import Run, RunLog, run_id_for
from modelyard.operators.drift import effective_sample_size, ks_test
from modelyard.operators.profiling import MIN_ROWS, fingerprint
from modelyard.operators.reshape import value_counts
from modelyard.operators.retraining import RetrainPolicy
from modelyard.operators.trips import filter_by_month, select_modeling_trips
from modelyard.session import checkpoint, resolve_output_dir
from modelyard.sources.files import write_dataset
from modelyard.sources.tables import read_table, create_small_dataframe

_HISTORY_SCHEMA = """
    file_month string, trip_count bigint, serving_version int, trained_on string, age_days int,
    ks_statistic double, expected_rmse double, live_rmse double, by_age boolean, by_drift boolean,
    by_error boolean, retrain boolean, new_version int, new_rmse double, low_volume boolean
"""


@dataclass(frozen=True)
class _ServingModel:
    model: PipelineModel
    version: int
    month: str
    holdout_rmse: float | None


def retrain_on_signal_loop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_age_days: int = 90,
    max_error_growth: float = RetrainPolicy.max_error_growth,
    min_drift: float = 0.05,
    rounds: int = 15,
    max_depth: int = 5,
    learning_rate: float = 0.3,
) -> DataFrame:
    """Process months in order, and retrain, register and promote the model whenever the policy triggers.

    The initial model is trained on the first month. Each later month is scored by the serving model and checked
    for model age, trip distance drift and RMSE growth relative to the model's holdout RMSE. Returns one row per
    month, with ``low_volume`` flagging months with few trips. Reruns reuse previously registered versions instead
    of training them again.
    """
    output_root = resolve_output_dir(spark, output_dir)
    trips = select_modeling_trips(read_table(spark, data_dir, "trips"))
    distance_counts = checkpoint(value_counts(trips, ["trip_distance"], ["file_month"]))
    trip_counts = dict(distance_counts.groupBy("file_month").agg(F.sum("n")).collect())
    registry = ModelRegistry(
        spark, f"{output_root}/registry", read_table(spark, data_dir, "registry_events")
    )
    run_log = RunLog(spark, f"{output_root}/run_log")
    policy = RetrainPolicy(max_age_days, max_error_growth, min_drift)
    params = {"rounds": rounds, "max_depth": max_depth, "learning_rate": learning_rate}

    serving, history = None, []
    for month in sorted(trip_counts):
        record = {
            "file_month": month,
            "trip_count": trip_counts[month],
            "low_volume": trip_counts[month] < MIN_ROWS,
        }
        if serving is not None:
            record |= _evaluate_retrain_policy(
                serving, month, filter_by_month(trips, month), distance_counts, policy
            ).asDict()
        if record.setdefault("retrain", True):
            serving = _promote_new_model(
                month,
                *_train_holdout_split(filter_by_month(trips, month)),
                params,
                registry,
                run_log,
            )
            record |= {"new_version": serving.version, "new_rmse": serving.holdout_rmse}
        history.append(record)
    result = create_small_dataframe(spark, history, _HISTORY_SCHEMA)
    write_dataset(result, f"{output_root}/retraining_history", "json")
    return result


def _evaluate_retrain_policy(
    serving: _ServingModel,
    month: str,
    trips: DataFrame,
    distance_counts: DataFrame,
    policy: RetrainPolicy,
) -> Row:
    model_age = date.fromisoformat(f"{month}-01") - date.fromisoformat(
        f"{serving.month}-01"
    )
    metrics = ks_test(
        filter_by_month(distance_counts, serving.month),
        filter_by_month(distance_counts, month),
    ).select(
        F.lit(serving.version).alias("serving_version"),
        F.lit(serving.month).alias("trained_on"),
        F.lit(model_age.days).alias("age_days"),
        F.col("statistic").alias("ks_statistic"),
        effective_sample_size().alias("effective_rows"),
        F.lit(serving.holdout_rmse).cast("double").alias("first_rmse"),
        F.lit(rmse_of(serving.model.transform(trips))).alias("last_rmse"),
    )
    column_mapping = {"first_rmse": "expected_rmse", "last_rmse": "live_rmse"}
    return policy.decide(metrics).withColumnsRenamed(column_mapping).first()


def _train_holdout_split(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split trips into train and holdout sets, swapping the two if the train set would be empty.

    Trips have no primary key, so the split uses all column values. This keeps duplicate rows in the same set.
    """
    split = holdout_split(F.concat_ws(",", *trips.columns))
    train = trips.filter(split == "train")
    holdout = trips.filter(split == "test")
    return (holdout, train) if train.isEmpty() else (train, holdout)


def _promote_new_model(
    month: str,
    train: DataFrame,
    holdout: DataFrame,
    params: dict,
    registry: ModelRegistry,
    run_log: RunLog,
) -> _ServingModel:
    run_id = run_id_for("retraining", month, fingerprint(train), params)
    started_at = utc_now()
    version = registry.version_of_run(run_id)
    if version is not None:
        model = registry.load(MODEL_NAME, version=version)
        return _ServingModel(model, version, month, rmse_of(model.transform(holdout)))

    model = TrainingSet.by_route(train).fit_boosted(**params)
    rmse = rmse_of(model.transform(holdout))
    tags = {"model_family": "boosted_trees", "train_month": month}
    run_log.log(
        [
            Run(
                run_id,
                MODEL_NAME,
                f"retraining_{month}",
                started_at,
                params,
                {"rmse": rmse},
                tags,
            )
        ]
    )
    input_example = train.select(*MODEL_INPUT_COLUMNS)
    version = registry.register(
        MODEL_NAME,
        model,
        run_id,
        input_example,
        rmse,
        tags,
        stage="Production",
        archive_existing=True,
    )
    return _ServingModel(model, version, month, rmse)
