"""Spark session setup, and the shared directory for checkpoints and intermediate results."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}

# Number of model fits, or other independent work items, that submit Spark jobs concurrently.
DEFAULT_PARALLELISM = 10

_settings_lock = threading.RLock()


def build_session(
    app_name: str = "modelyard",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run in any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session falls back to a temporary folder: on a cluster that folder would differ
    from machine to machine and vanish with them.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="modelyard-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_dir(spark)}/modelyard-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that losing an executor can't change its contents."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def delete_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete the checkpoint files that this run wrote for an RDD. Call only once nothing depends on it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(rdd.getCheckpointFile())
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def build_with_conf(
    spark: SparkSession, key: str, value: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Call ``build_fn`` with a session config temporarily set, then restore the previous value.

    Spark may not read a config until the plan executes, so the result is eagerly checkpointed unless
    the session already has the requested value.
    """
    with _settings_lock:
        previous_value = spark.conf.get(key, None)
        if previous_value == value:
            return build_fn()
        spark.conf.set(key, value)
        try:
            return checkpoint(build_fn())
        finally:
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = DEFAULT_PARALLELISM,
) -> list[Result]:
    """Apply ``func`` to independent items in a thread pool, and return the results in input order.

    Model fitting is a long sequence of short Spark jobs. Running several fits concurrently keeps the
    executors busy while each one waits for its next job to be scheduled.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
