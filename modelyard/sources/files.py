"""Read and write CSV, JSON and Parquet files with lossless round trips."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.session import run_concurrently
from modelyard.sources.filesystem import ensure_replaceable, escape_glob, exists
from modelyard.sources.schemas import MODEL_METADATA
from modelyard.sources.tables import create_small_dataframe

FILE_LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint"

# Entries that Spark creates in a dataset directory: marker files, part files and partition directories.
_DATASET_ENTRY_PATTERN = r"_SUCCESS|_temporary|\..*\.crc|part-.*|\w+=.*"

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **_TIMESTAMP_OPTIONS,
}

# Multiline CSV files aren't splittable, so each is read by one task. The row limit keeps the files small.
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    "csv": {**_CSV_OPTIONS, "maxRecordsPerFile": "2000000"},
}

# In CSV, null is written as an empty field and an empty string as "". Spark reads both as null unless
# nullValue is non-empty, so it is set to a random sentinel that won't occur in the data.
_READ_OPTIONS = {
    "parquet": {},
    "json": {**_TIMESTAMP_OPTIONS, "mode": "FAILFAST"},
    "csv": {
        **_CSV_OPTIONS,
        "mode": "FAILFAST",
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
    },
}


class NotParquetError(ValueError):
    """Raised when a path contains no data files, or a file that isn't Parquet."""


def write_dataset(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` to ``path``, overwriting an existing dataset but refusing to overwrite unrelated files."""
    ensure_replaceable(df.sparkSession, path, _DATASET_ENTRY_PATTERN)
    writer = df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])
    writer.save(path, mode="overwrite", partitionBy=list(partition_by) or None)


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_col: str,
    file_format: str = "parquet",
    covering: Sequence[str] = (),
) -> None:
    """Write ``df`` with dynamic partition overwrite, leaving all other partitions unchanged.

    A partition is committed only after all its files are written, so retries are idempotent. ``covering``
    lists partition values to overwrite even if ``df`` has no rows for them; those partitions are emptied.
    """
    if not all(re.fullmatch(r"[\w-]+", value) for value in covering):
        raise ValueError(
            f"A covered value holds only letters, digits, '_' and '-': {covering!r}"
        )
    partition_paths = {value: f"{path}/{partition_col}={value}" for value in covering}
    existing_values = [
        value
        for value, partition_path in partition_paths.items()
        if exists(df.sparkSession, partition_path)
    ]
    writer = df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])
    writer.save(
        path,
        mode="overwrite",
        partitionBy=partition_col,
        partitionOverwriteMode="dynamic",
    )
    overwritten_partitions = (
        df.filter(F.col(partition_col).isin(existing_values))
        .select(partition_col)
        .distinct()
        .collect()
        if existing_values
        else []
    )
    for value in set(existing_values) - {row[0] for row in overwritten_partitions}:
        write_dataset(
            df.drop(partition_col).filter(F.lit(False)),
            partition_paths[value],
            file_format,
        )


def rebalance_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance ``df`` by ``partition_col`` before a write, to avoid producing many small files.

    A small partition is written as one file, and a large one is split across as many tasks as it needs.
    """
    return df.hint("rebalance", partition_col)


def read_dataset(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a dataset with an explicit schema, in schema column order. A missing path gives an empty DataFrame."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not exists(spark, path):
        return create_small_dataframe(spark, [], struct_type)
    reader = (
        spark.read.format(file_format)
        .schema(struct_type)
        .options(**_READ_OPTIONS[file_format])
    )
    return reader.load(escape_glob(path)).select(
        *(f"`{name.replace('`', '``')}`" for name in struct_type.names)
    )


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: str,
    partition_col: str,
    values: Sequence[str],
) -> DataFrame:
    """Read the Parquet partitions for the given ``values``, without listing any other partitions."""
    struct_type = StructType.fromDDL(schema)
    partition_paths = [
        partition_path
        for value in values
        if exists(spark, partition_path := f"{path}/{partition_col}={value}")
    ]
    if not partition_paths:
        return create_small_dataframe(spark, [], struct_type)
    return (
        spark.read.schema(struct_type)
        .option("basePath", path)
        .parquet(*map(escape_glob, partition_paths))
        .select(*struct_type.names)
    )


def group_paths_by_schema(
    spark: SparkSession, path: str
) -> dict[StructType, list[str]]:
    """Map each schema found in a Parquet file or directory to the paths that have it.

    Only footers are read, in one Spark job. Files are inspected individually only if their schemas can't be merged.
    """
    try:
        return {spark.read.parquet(escape_glob(path), mergeSchema=True).schema: [path]}
    except (Py4JJavaError, PySparkException) as error:
        if re.search("UNABLE_TO_INFER_SCHEMA|CANNOT_READ_FILE_FOOTER", str(error)):
            raise NotParquetError(f"{path} holds no readable Parquet data.") from error
        if "CANNOT_MERGE" not in str(error):
            raise
    paths_by_schema = {}
    files = [file.path for file in list_files(spark, path).collect()]
    for [(schema, schema_paths)] in run_concurrently(
        spark, lambda file: group_paths_by_schema(spark, file).items(), files
    ):
        paths_by_schema.setdefault(schema, []).extend(schema_paths)
    return paths_by_schema


def read_parquet_with_schema(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet files or directories that share a schema (see ``group_paths_by_schema``) in one scan."""
    return spark.read.schema(schema).parquet(*map(escape_glob, paths))


def write_and_reload(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a dataset and read it back, so that downstream steps don't recompute it."""
    write_dataset(df, path, file_format, partition_by)
    return read_dataset(df.sparkSession, path, df.schema, file_format)


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline to ``path``, overwriting an existing model but refusing to overwrite unrelated files."""
    ensure_replaceable(spark, path, "metadata|stages")
    model.write().overwrite().save(path)


def read_model_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per metadata document at ``path``, which may be a glob pattern."""
    return spark.read.schema(MODEL_METADATA).json(path, multiLine=True, mode="FAILFAST")


def list_files(
    spark: SparkSession, paths: str | Sequence[str], pattern: str = "*"
) -> DataFrame:
    """Recursively list the data files under ``paths`` as ``FILE_LISTING_SCHEMA`` rows, without opening them."""
    return _read_binary_files(spark, paths, pattern).drop("content")


def find_latest_file(
    spark: SparkSession, paths: str | Sequence[str], pattern: str = "*.parquet"
) -> str | None:
    """Return the path of the most recently modified file under ``paths``, or None if there are no files."""
    return (
        list_files(spark, paths, pattern)
        .agg(F.max_by("path", F.struct("modificationTime", "path")))
        .first()[0]
    )


def file_checksums(
    spark: SparkSession, directory: str, pattern: str = "*.parquet"
) -> DataFrame:
    """Return the path, size and SHA-256 of each file under ``directory``, to verify a copy byte for byte."""
    return _read_binary_files(spark, directory, pattern).select(
        "path", "length", F.sha2("content", 256).alias("sha256")
    )


def _read_binary_files(
    spark: SparkSession, paths: str | Sequence[str], pattern: str
) -> DataFrame:
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup="true"
    )
    return reader.load(
        [escape_glob(path) for path in ([paths] if isinstance(paths, str) else paths)]
    )
