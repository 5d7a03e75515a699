"""Parquet tables bucketed by a key, so that joins and aggregations on that key avoid a shuffle."""

from __future__ import annotations

import hashlib
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modelyard.sources.filesystem import glob_paths, qualified_uri


class BucketedTable:
    """An external table in the session catalog, with its files in ``<path>/<n>_buckets``.

    Spark trusts the declared bucket count, and a wrong one silently drops join matches. The count is therefore
    encoded in the directory name, so that later sessions can register the table correctly. A new table uses
    ``buckets``, which defaults to ``spark.sql.shuffle.partitions``. Choose it for the table's eventual size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        buckets: int | None = None,
    ):
        existing_buckets = [
            int(basename(table_dir).partition("_")[0])
            for table_dir in glob_paths(spark, path, "[0-9]*_buckets")
        ]
        if existing_buckets and buckets not in (None, existing_buckets[0]):
            raise ValueError(
                f"The table at {path} has {existing_buckets[0]} buckets, not {buckets}."
            )
        self.buckets = (
            existing_buckets[0]
            if existing_buckets
            else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        table_dir = f"{path}/{self.buckets}_buckets"
        self.name = f"modelyard_{hashlib.sha256(qualified_uri(spark, table_dir).encode()).hexdigest()[:24]}"
        self._spark = spark
        self._key = key
        self._schema = StructType.fromDDL(schema)

        location = (
            qualified_uri(spark, table_dir, escaped=False)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.name} ({schema}) USING parquet
            OPTIONS ('mapreduce.fileoutputcommitter.marksuccessfuljobs' = 'false')
            CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {self.buckets} BUCKETS LOCATION '{location}'
        """)
        spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        """Return all rows, hash-partitioned by the bucket key."""
        return self._spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as at most one file per bucket. A key's rows go to one file, so pre-aggregate skewed keys.

        The write isn't atomic and a failure may leave some files behind, so pass only rows not already in the table.
        """
        writer = df.to(self._schema).repartition(self.buckets, self._key).write
        writer.bucketBy(self.buckets, self._key).sortBy(self._key).saveAsTable(
            self.name, "parquet", "append"
        )
