"""Train on the sparse feature matrices saved by ``trip_feature_matrices``."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.dates import utc_now
from modelyard.ml.duration import MODEL_NAME, TrainingSet, rmse_of
from modelyard.ml.learners import encode_for_training, rank_feature_importances
from modelyard.ml.run_log import Run, RunLog, run_id_for
from modelyard.ml.stages import add_columns
from modelyard.ml.tree_models import apply_model
from modelyard.plans.trips.features import (
    MATRIX_SCHEMA,
    VOCABULARY_SCHEMA,
    trip_feature_matrices,
)
from modelyard.session import resolve_output_dir
from modelyard.sources.files import read_dataset


def duration_matrix_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    matrices_dir: str | None = None,
    n_estimators: int = 100,
    max_depth: int = 10,
) -> DataFrame:
    """Train and log a random forest on saved feature matrices, and rank all features by importance.

    ``matrices_dir`` is the output directory of ``trip_feature_matrices``. If omitted, that job runs first.
    """
    output_root = resolve_output_dir(spark, output_dir)
    started_at = utc_now()
    if matrices_dir is None:
        trip_feature_matrices(spark, data_dir, matrices_dir := output_root)
    vocabulary = read_dataset(
        spark, f"{matrices_dir}/trip_vocabulary", VOCABULARY_SCHEMA
    )
    matrix = read_dataset(spark, f"{matrices_dir}/trip_features", MATRIX_SCHEMA)
    train_rows, validation_rows = (
        matrix.filter(F.col("split") == split) for split in ("train", "validation")
    )
    # Safe to collect: the forest needs a name for every feature, so any usable vocabulary fits on the driver.
    feature_to_index = dict(vocabulary.orderBy("feature_index").collect())
    if not feature_to_index:
        raise LookupError(f"There are no saved feature matrices in {matrices_dir}.")

    encoder, feature_names = _build_vector_pipeline(feature_to_index)
    train = TrainingSet(
        encode_for_training(encoder, train_rows, "duration"),
        feature_names,
        encoder.stages,
    )
    params = {"n_estimators": n_estimators, "max_depth": max_depth}
    model = train.fit_forest(**params)
    rmse = rmse_of(apply_model(model, validation_rows))
    ranking = rank_feature_importances(spark, model, feature_names)

    run_log = RunLog(spark, f"{output_root}/run_log")
    run_id = run_id_for("matrix-forest", started_at)
    tags = {
        "model_family": "random_forest",
        **run_log.save_artifacts(run_id, top_features=ranking.filter("rank <= 20")),
    }
    run_log.log(
        [
            Run(
                run_id,
                MODEL_NAME,
                "matrix_forest",
                started_at,
                params,
                {"rmse": rmse},
                tags,
            )
        ]
    )
    counts = (
        train_rows.select(F.explode("feature_indices").alias("feature_index"))
        .groupBy("feature_index")
        .count()
    )
    return (
        vocabulary.join(ranking, "feature")
        .join(counts, "feature_index", "left")
        .select(
            "feature",
            "feature_index",
            F.coalesce("count", F.lit(0)).alias("trip_count"),
            "importance",
            "rank",
            F.lit(validation_rows.count()).cast("long").alias("validation_rows"),
            F.lit(rmse).cast("double").alias("rmse"),
            F.lit(train.baseline_rmse(validation_rows))
            .cast("double")
            .alias("baseline_rmse"),
        )
    )


def _build_vector_pipeline(
    feature_to_index: dict[str, int],
) -> tuple[PipelineModel, list[str]]:
    """Return a JVM-only pipeline from index and value arrays to sparse ``features``, and the feature names."""
    one_hot_features = [name for name in feature_to_index if "=" in name]
    numeric_features = [name for name in feature_to_index if "=" not in name]
    map_expr = "map_from_arrays(feature_indices, feature_values)"
    numeric_exprs = {
        name: f"coalesce({map_expr}[{feature_to_index[name]}], 0D)"
        for name in numeric_features
    }
    stages = [
        add_columns(
            {"listed": "CAST(feature_indices AS array<string>)", **numeric_exprs}
        )
    ]
    inputs = numeric_features
    if one_hot_features:
        indices = [str(feature_to_index[name]) for name in one_hot_features]
        stages = [
            *stages,
            CountVectorizerModel.from_vocabulary(indices, "listed", "set"),
        ]
        inputs = ["set", *numeric_features]
    return (
        PipelineModel(
            [*stages, VectorAssembler(inputCols=inputs, outputCol="features")]
        ),
        one_hot_features + numeric_features,
    )
