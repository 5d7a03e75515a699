"""Trip duration experiments. Each trains on one month and validates on the next."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.dates import next_month, utc_now
from modelyard.functions.sampling import DEFAULT_SEED
from modelyard.functions.trips import MODEL_INPUT_COLUMNS
from modelyard.ml.duration import MODEL_NAME, TrainingSet, boost_until_stalled
from modelyard.ml.learners import (
    encode_for_validation,
    rank_feature_importances,
    with_prediction,
)
from modelyard.ml.model_registry import CHAMPION, ModelRegistry
from modelyard.ml.route_regression import compute_route_moments, fit_from_moments
from modelyard.ml.run_log import Run, RunLog, run_id_for
from modelyard.ml.studies import Study, ranked_trials
from modelyard.ml.tuning import Settings, random_settings
from modelyard.operators.binning import histogram
from modelyard.operators.metrics import regression_metrics
from modelyard.operators.profiling import fingerprint
from modelyard.operators.reshape import stack_rows
from modelyard.operators.trips import (
    TRAIN_MONTH,
    filter_valid_trips,
    filter_by_month,
    select_modeling_trips,
)
from modelyard.session import checkpoint, resolve_output_dir, run_concurrently
from modelyard.sources.files import save_model, write_dataset
from modelyard.sources.tables import read_table, create_small_dataframe

# Inclusive hyperparameter ranges for the random forest search.
FOREST_SEARCH_SPACE = {
    "n_estimators": (10, 50),
    "max_depth": (1, 20),
    "min_samples_split": (2, 10),
    "min_samples_leaf": (1, 4),
}

# Categorical subset splits roughly halve each node. Beyond this depth, trees overfit to individual trips and the forest
# exceeds driver memory. Deeper forests use one-hot encoded zones, where each split isolates a single zone.
MAX_CATEGORICAL_TREE_DEPTH = 8

TRACKED_MODELS = {
    "random_forest": {"n_estimators": 150, "max_depth": 7},
    "boosted_trees": {"rounds": 20, "max_depth": 5, "learning_rate": 0.3},
}


def duration_linear_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_month: str = TRAIN_MONTH,
) -> DataFrame:
    """Fit and save a least-squares model on route and distance, then score the next month."""
    train, validation = _select_month_and_next(
        select_modeling_trips(read_table(spark, data_dir, "trips")), train_month
    )
    model = fit_from_moments(compute_route_moments(train))
    save_model(
        spark, model, f"{resolve_output_dir(spark, output_dir)}/duration_linear/model"
    )
    return model.transform(validation).select(
        *validation.columns,
        F.col("route_constant_known").alias("route_known"),
        "slope",
        F.col("prediction").alias("predicted_duration"),
    )


def duration_tracked_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_month: str = TRAIN_MONTH,
) -> DataFrame:
    """Train and log a random forest and a boosted model, and return their residuals for each validation trip.

    Trips with missing inputs are retained. Each run saves its model and predictions. The random forest run also
    saves its top features and a residual histogram.
    """
    run_log = RunLog(spark, f"{resolve_output_dir(spark, output_dir)}/run_log")
    started_at = utc_now()
    trips, validation = _select_month_and_next(
        filter_valid_trips(read_table(spark, data_dir, "trips")), train_month
    )
    train = TrainingSet.by_zone(trips, fill_distance=True)
    fit_functions = {
        "random_forest": train.fit_forest,
        "boosted_trees": train.fit_boosted,
    }
    fitted = run_concurrently(
        spark,
        lambda family: fit_functions[family](**TRACKED_MODELS[family]),
        fit_functions,
    )
    models = dict(zip(fit_functions, fitted, strict=True))

    scored = PipelineModel(train.encoder).transform(validation)
    for family, model in models.items():
        scored = with_prediction(scored, model.stages[-1], family)
    predictions = stack_rows(
        {family: {"y_pred": F.col(family)} for family in models}, "model_family"
    )
    stacked = scored.select(
        *MODEL_INPUT_COLUMNS, F.col("duration").alias("y_true"), predictions
    )
    residual = (F.col("y_true") - F.col("y_pred")).alias("error")
    residuals = checkpoint(
        stacked.select(
            "model_family", *MODEL_INPUT_COLUMNS, "y_true", "y_pred", residual
        )
    )

    def save_run_artifacts(family: str) -> Run:
        run_id = run_id_for("tracked", family, started_at)
        family_residuals = residuals.filter(F.col("model_family") == family)
        tables = {"predictions": family_residuals.select("y_true", "y_pred", "error")}
        if family == "random_forest":
            tables["top_features"] = rank_feature_importances(
                spark, models[family], train.feature_names
            ).filter("rank <= 20")
            tables["error_histogram"] = histogram(family_residuals, ["error"], 50)
        artifact_tags = run_log.save_artifacts(run_id, models[family], **tables)
        metrics = (
            regression_metrics(family_residuals, "y_true", "y_pred").first().asDict()
        )
        tags = {"model_family": family, "train_month": train_month, **artifact_tags}
        return Run(
            run_id,
            MODEL_NAME,
            family,
            started_at,
            TRACKED_MODELS[family],
            metrics,
            tags,
        )

    run_log.log(run_concurrently(spark, save_run_artifacts, models))
    return residuals


def duration_forest_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_month: str = TRAIN_MONTH,
    trials: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune a random forest by random search as one logged study, and save the best trials and hyperparameters.

    Zones are native categorical features with subset splits for depths up to ``MAX_CATEGORICAL_TREE_DEPTH``.
    A rerun with the same data and seed resumes from the trials already logged.
    """
    output_root = resolve_output_dir(spark, output_dir)
    started_at = utc_now()
    trips, validation = _select_month_and_next(
        select_modeling_trips(read_table(spark, data_dir, "trips")), train_month
    )
    param_sets = random_settings(FOREST_SEARCH_SPACE, trials, seed)
    train = TrainingSet.by_zone_subsets(trips, concurrent_fits=10)
    deep_param_sets = [
        params
        for params in param_sets
        if params["max_depth"] > MAX_CATEGORICAL_TREE_DEPTH
    ]
    one_hot_train = (
        TrainingSet.by_zone(trips, concurrent_fits=10) if deep_param_sets else None
    )

    def evaluate_trial(params: Settings) -> float:
        return (one_hot_train if params in deep_param_sets else train).try_forest(
            validation, **params
        )

    study_id = run_id_for(
        "forest-search", fingerprint(trips), fingerprint(validation), seed
    )
    tags = {"model_family": "random_forest", "train_month": train_month}
    run = Run(study_id, MODEL_NAME, "search", started_at, tags=tags)
    study = Study(RunLog(spark, f"{output_root}/run_log"), run, param_sets)
    trial_results = study.finish(evaluate_trial)

    ranking = ranked_trials(spark, param_sets, trial_results)
    best_params = ranking.filter("rank = 1").select(*FOREST_SEARCH_SPACE)
    write_dataset(
        ranking.filter("rank <= 5"), f"{output_root}/forest_search/best_trials", "json"
    )
    write_dataset(best_params, f"{output_root}/forest_search/best_settings", "json")
    return ranking.select(
        "trial_number",
        *FOREST_SEARCH_SPACE,
        F.lit(train.trip_count).cast("long").alias("train_rows"),
        F.lit(validation.count()).cast("long").alias("validation_rows"),
        "rmse",
        F.lit(train.baseline_rmse(validation)).alias("baseline_rmse"),
        "rank",
    )


def duration_early_stopping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_month: str = TRAIN_MONTH,
    max_rounds: int = 100,
    patience: int = 10,
    max_depth: int = 6,
    learning_rate: float = 0.3,
) -> DataFrame:
    """Train a boosted model with early stopping, save the best round's model, and return the learning curve."""
    trips, validation_trips = _select_month_and_next(
        select_modeling_trips(read_table(spark, data_dir, "trips")), train_month
    )
    train = TrainingSet.by_route(trips)
    validation = encode_for_validation(
        PipelineModel(train.encoder), validation_trips, "duration"
    )
    curve = boost_until_stalled(
        train, validation, max_rounds, patience, max_depth, learning_rate
    )
    save_model(
        spark,
        curve.best_model,
        f"{resolve_output_dir(spark, output_dir)}/duration_early_stopping/model",
    )
    baseline_rmse = train.baseline_rmse(validation)
    rounds = enumerate(
        zip(curve.train_rmse, curve.validation_rmse, strict=True), start=1
    )
    return create_small_dataframe(
        spark,
        (
            (round_no, *rmses, round_no == curve.best_round, baseline_rmse)
            for round_no, rmses in rounds
        ),
        "round_no int, train_rmse double, validation_rmse double, is_best boolean, baseline_rmse double",
    )


def duration_register_and_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_month: str = TRAIN_MONTH,
    n_estimators: int = 30,
    max_depth: int = 7,
) -> DataFrame:
    """Register a random forest in Staging with the champion alias, and return predictions to compare across reloads.

    Each validation trip is scored by the original model and by the model loaded by version, by alias and by stage.
    """
    train, validation = _select_month_and_next(
        select_modeling_trips(read_table(spark, data_dir, "trips")), train_month
    )
    model = TrainingSet.by_zone_subsets(train).fit_forest(n_estimators, max_depth)
    registry_events = read_table(spark, data_dir, "registry_events")
    registry = ModelRegistry(
        spark, f"{resolve_output_dir(spark, output_dir)}/registry", registry_events
    )
    run_id = run_id_for("staged-forest", utc_now())
    input_example = train.select(*MODEL_INPUT_COLUMNS)
    version = registry.register(
        MODEL_NAME, model, run_id, input_example, stage="Staging", alias=CHAMPION
    )

    selectors = {"version": version, "alias": CHAMPION, "stage": "Staging"}
    loaded_models = run_concurrently(
        spark, lambda key: registry.load(MODEL_NAME, **{key: selectors[key]}), selectors
    )
    versioned = validation.withColumn("model_version", F.lit(version))
    scored = with_prediction(versioned, model, "predicted_duration")
    for key, loaded_model in zip(selectors, loaded_models, strict=True):
        scored = with_prediction(scored, loaded_model, f"by_{key}")
    return scored


def _select_month_and_next(trips: DataFrame, month: str) -> list[DataFrame]:
    return [
        filter_by_month(trips, m).select(*MODEL_INPUT_COLUMNS, "duration")
        for m in (month, next_month(month))
    ]
