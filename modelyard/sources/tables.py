"""Batch and streaming readers for the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.sources.filesystem import escape_glob
from modelyard.sources.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, a file or directory, with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        f"{escape_glob(data_dir)}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_trigger: int | None = None,
    subfolders: bool = False,
) -> DataFrame:
    """Read a table as a file stream. With ``subfolders``, read the files in its subdirectories."""
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(TABLES[table_name]).option("maxFileAge", "36500d")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # The file source requires a literal path to be a directory; a glob can also match a single file.
    return reader.parquet(
        f"{escape_glob(data_dir)}/{{{table_name}.parquet}}{'/*' if subfolders else ''}"
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as settings or scores. Missing keys become null.

    Converting through Arrow embeds the rows in the query plan, so evaluating them doesn't start a Python worker.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
