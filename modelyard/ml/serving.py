"""Package models as directories that any scorer can load, and select the model used by scoring jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from modelyard.functions.dates import PYTHON_TIMESTAMP_FORMAT, utc_now
from modelyard.ml.duration import MODEL_NAME
from modelyard.ml.learners import with_prediction
from modelyard.ml.model_registry import ModelRegistry
from modelyard.ml.signature import Signature
from modelyard.operators.predictions import PREDICTED_COL
from modelyard.operators.saved_models import SavedModel, TripScorer, load_deployed_model
from modelyard.sources.files import read_dataset, save_model, write_dataset
from modelyard.sources.filesystem import exists
from modelyard.sources.schemas import MODEL_METADATA, SAVED_MODELS_SCHEMA
from modelyard.sources.tables import read_table, create_small_dataframe

TRIP_SIGNATURE = Signature(
    "pu_location_id bigint, do_location_id bigint, trip_distance double"
)

# Only exported models set ``kind``. A directory without it, such as one from the registry, holds a Spark ML pipeline.
_METADATA_SCHEMA = f"{MODEL_METADATA}, input_schema string, kind string"
_EXPORT_COLUMNS = ("model_dir", "kind", "base_value", "weights", "nodes")


@dataclass(frozen=True)
class PackagedModel(TripScorer):
    """A trained pipeline or exported model with an input signature that is enforced before scoring.

    Its directory contains ``model/``, which includes all preprocessing, and ``metadata/``, which is written last.
    """

    timestamp: str | None
    signature: Signature
    model: PipelineModel | SavedModel

    @classmethod
    def of_export(
        cls, model: SavedModel, timestamp: str | None = None
    ) -> PackagedModel:
        """Package an exported model with the standard trip signature. ``timestamp`` defaults to the current time."""
        model_info = model.model_name, model.model_version, model.run_id, model.rmse
        return cls(
            *model_info,
            timestamp or utc_now().strftime(PYTHON_TIMESTAMP_FORMAT),
            TRIP_SIGNATURE,
            model,
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> PackagedModel:
        """Load a model from a directory written by ``save`` or by a registry."""
        if not is_model_folder(spark, model_dir):
            raise FileNotFoundError(f"There is no complete model in {model_dir}.")
        metadata = read_dataset(
            spark, f"{model_dir}/metadata", _METADATA_SCHEMA, "json"
        ).first()
        model_info = (
            metadata.model_name,
            metadata.version,
            metadata.run_id,
            metadata.rmse,
        )
        if metadata.kind is None:
            model = PipelineModel.load(f"{model_dir}/model")
        else:
            model = SavedModel(
                *model_info,
                *read_dataset(spark, f"{model_dir}/model", SAVED_MODELS_SCHEMA)
                .select(*_EXPORT_COLUMNS)
                .first(),
            )
        return cls(
            *model_info, metadata.timestamp, Signature(metadata.input_schema), model
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model and its metadata."""
        path, kind = f"{model_dir}/model", None
        if isinstance(self.model, SavedModel):
            kind = self.model.kind
            row = {name: getattr(self.model, name) for name in _EXPORT_COLUMNS}
            write_dataset(
                create_small_dataframe(spark, [row], SAVED_MODELS_SCHEMA).select(
                    *_EXPORT_COLUMNS
                ),
                path,
            )
        else:
            save_model(spark, self.model, path)
        model_info = (
            self.model_name,
            self.model_version,
            self.run_id,
            self.rmse,
            self.timestamp,
        )
        metadata_df = create_small_dataframe(
            spark, [(*model_info, path, self.signature.ddl, kind)], _METADATA_SCHEMA
        )
        write_dataset(metadata_df, f"{model_dir}/metadata", "json")

    def score(self, trips_df: DataFrame) -> DataFrame:
        validated_df = self.signature.enforce(trips_df)
        if isinstance(self.model, SavedModel):
            return self.model.score(validated_df)
        return with_prediction(validated_df, self.model, PREDICTED_COL)


def is_model_folder(spark: SparkSession, model_dir: str) -> bool:
    """Return whether the directory contains a fully written model."""
    return exists(spark, f"{model_dir}/metadata/_SUCCESS")


def package_deployed_export(spark: SparkSession, data_dir: str, model_dir: str) -> None:
    """Save the latest boosted model from the ``saved_models`` table to ``model_dir``, unless it already holds one."""
    if not is_model_folder(spark, model_dir):
        exports_df = read_table(spark, data_dir, "saved_models")
        model = load_deployed_model(exports_df)
        deployed_df = exports_df.filter(exports_df.model_dir == model.model_dir)
        trained_at = deployed_df.selectExpr(
            "get_json_object(metadata_json, '$.timestamp')"
        ).first()[0]
        PackagedModel.of_export(model, trained_at).save(spark, model_dir)


def load_serving_model(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> TripScorer:
    """Load the Production version from ``registry_dir`` if given, otherwise the latest exported boosted model."""
    if registry_dir is None:
        return load_deployed_model(read_table(spark, data_dir, "saved_models"))
    registry = ModelRegistry(spark, registry_dir)
    return PackagedModel.load(
        spark,
        registry.folder(MODEL_NAME, registry.resolve(MODEL_NAME, stage="Production")),
    )
