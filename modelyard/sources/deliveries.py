"""Parquet datasets in which each write adds one Hive-style partition, ``delivery=<number or name>``.

Spark commits a partition only after all its files are written, and rewriting it overwrites it. Each delivery is
therefore atomic and idempotent, so retries and replayed micro-batches are safe. Any Parquet reader can open these
datasets. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from modelyard.operators.joins import join_null_safe
from modelyard.sources.files import read_dataset, replace_partitions
from modelyard.sources.filesystem import exists

DELIVERY_COL = "delivery"


def get_latest_records(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the record with the highest ``delivery`` for each key, dropping that column."""
    latest_row = F.max_by(F.struct(*df.drop(DELIVERY_COL).columns), DELIVERY_COL).alias(
        "_row"
    )
    return df.groupBy(*key_cols).agg(latest_row).select("_row.*")


@dataclass(frozen=True)
class DeliveryDataset:
    """A stateless handle to a dataset's path and schema. Nothing is cached; every call goes to storage."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, df: DataFrame, delivery: int | str) -> None:
        """Write ``df`` to this delivery's partition, overwriting any previous attempt."""
        delivery_df = df.select(
            *StructType.fromDDL(self.schema).names,
            F.lit(str(delivery)).alias(DELIVERY_COL),
        )
        replace_partitions(
            delivery_df, self.path, DELIVERY_COL, covering=[str(delivery)]
        )

    def has(self, delivery: int | str) -> bool:
        """Return whether this delivery's partition exists. An empty delivery doesn't create one."""
        return exists(self.spark, f"{self.path}/{DELIVERY_COL}={delivery}")

    def read(self, delivery: int | str | None = None) -> DataFrame:
        """Read the given delivery, or all deliveries by default."""
        read_path = (
            self.path if delivery is None else f"{self.path}/{DELIVERY_COL}={delivery}"
        )
        return read_dataset(self.spark, read_path, self.schema)

    def numbered(self) -> DataFrame:
        """Read all rows, including the ``delivery`` partition column as a number."""
        return read_dataset(
            self.spark, self.path, f"{self.schema}, {DELIVERY_COL} bigint"
        )

    def next_number(self) -> int:
        """Return the highest delivery number plus one, or 0 if the dataset is empty."""
        return (
            self.numbered()
            .agg(F.coalesce(F.max(DELIVERY_COL) + 1, F.lit(0)))
            .first()[0]
        )

    def latest(self, key_cols: Sequence[str]) -> DataFrame:
        """Return the latest record for each key."""
        return get_latest_records(self.numbered(), key_cols)

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Write the new and changed records in ``df`` as the next delivery. ``df`` must have one row per key."""
        df = df.to(StructType.fromDDL(self.schema))
        if next_delivery := self.next_number():
            existing_df = get_latest_records(
                join_null_safe(
                    self.numbered(), df.select(*key_cols), key_cols, "left_semi"
                ),
                key_cols,
            )
            row_struct = _to_comparable_row(df).alias("_content")
            df = df.select("*", row_struct).join(
                existing_df.select(row_struct), "_content", "left_anti"
            )
        self.write(df, next_delivery)


def _to_comparable_row(df: DataFrame) -> Column:
    """Pack all columns into a struct, converting maps to sorted entry arrays because Spark can't compare maps."""
    map_cols = {
        field.name for field in df.schema if isinstance(field.dataType, MapType)
    }
    return F.struct(
        *(
            F.sort_array(F.map_entries(name)).alias(name) if name in map_cols else name
            for name in df.columns
        )
    )
