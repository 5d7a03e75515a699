"""Track the model currently deployed for batch scoring and its release history.

::

    <path>/releases/<n>/    a copy of each deployed model directory
    <path>/history/         one row per release; the latest identifies the deployed model

Deployment is atomic: a release is fully copied before its history row is written. Readers see either the old model
or the new one, and a failed deployment leaves the old model in place.
"""

from __future__ import annotations

import logging
from posixpath import dirname

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.dates import utc_now
from modelyard.ml.serving import PackagedModel
from modelyard.sources.deliveries import DeliveryDataset
from modelyard.sources.files import find_latest_file
from modelyard.sources.filesystem import glob_paths
from modelyard.sources.tables import create_small_dataframe

logger = logging.getLogger(__name__)

_MODEL_IDENTITY_COLUMNS = ("model_name", "model_version", "run_id", "rmse", "timestamp")
_RELEASE_SCHEMA = """
    release bigint, model_name string, model_version string, run_id string, rmse double, timestamp string,
    source string, deployed_at timestamp_ntz
"""


def find_latest_model_dir(spark: SparkSession, models_dir: str) -> str:
    """Return the most recently modified, fully written model directory in ``models_dir``."""
    metadata_dirs = [
        dirname(success_marker)
        for success_marker in glob_paths(spark, models_dir, "*/metadata/_SUCCESS")
    ]
    if not metadata_dirs:
        raise FileNotFoundError(
            f"There is no model folder in {models_dir}; the deployed model stays."
        )
    return dirname(dirname(find_latest_file(spark, metadata_dirs, "*.json")))


class Deployment:
    """A persisted model deployment. Supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._history = DeliveryDataset(spark, f"{path}/history", _RELEASE_SCHEMA)

    def history(self) -> DataFrame:
        """Return all releases with their model name, version, RMSE, timestamp, source path and deployment time."""
        return self._history.read()

    def current(self) -> Row | None:
        """Return the ``history`` row of the deployed model, or None if no model is deployed."""
        return self.history().orderBy(F.desc("release")).first()

    def model(self) -> PackagedModel:
        """Load the deployed model, regardless of its type."""
        if (current := self.current()) is None:
            raise LookupError(f"No model is deployed in {self.path}.")
        return PackagedModel.load(self.spark, f"{self.path}/releases/{current.release}")

    def deploy(self, model_dir: str) -> None:
        """Deploy the model in ``model_dir`` unless it is already deployed. Pass an earlier release to roll back."""
        model = PackagedModel.load(self.spark, model_dir)
        current = self.current()
        identity = tuple(getattr(model, name) for name in _MODEL_IDENTITY_COLUMNS)
        if current is None or identity != tuple(
            current[name] for name in _MODEL_IDENTITY_COLUMNS
        ):
            release = 1 if current is None else current.release + 1
            model.save(self.spark, f"{self.path}/releases/{release}")
            self._history.write(
                create_small_dataframe(
                    self.spark,
                    [(release, *identity, model_dir, utc_now())],
                    _RELEASE_SCHEMA,
                ),
                release,
            )
        logger.info(
            "Model %s, version %s of run %s, is deployed. Its RMSE is %s, and it dates from %s.",
            *identity,
        )
