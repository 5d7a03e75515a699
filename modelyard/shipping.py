"""Distribute this package to the executors, for the few steps that run Python code on them."""

from __future__ import annotations

import io
import threading
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from modelyard.session import get_shared_dir

_PACKAGE_DIR = Path(__file__).resolve().parent
_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors that don't have it installed. Runs once per SparkContext."""
    sc = spark.sparkContext
    with _ship_lock:
        # If the package isn't a directory, it was imported from an archive that Spark already distributes.
        if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source_file.read_bytes(),
                )
        path = spark._jvm.org.apache.hadoop.fs.Path(
            f"{get_shared_dir(spark)}/modelyard-{uuid.uuid4().hex}.zip"
        )
        file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        stream = file_system.create(path, False)
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        sc.addPyFile(file_system.makeQualified(path).toUri().toString())
        _shipped_contexts.add(sc)
