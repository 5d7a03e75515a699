"""Corpus table schemas and helpers shared by all document operators.

A document is a row with an integer ``doc_id`` and a ``text``. Its other columns may have any names.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.joins import LookupTable
from modelyard.sources.filesystem import escape_glob

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{escape_glob(data_dir)}/{name}.parquet"
    )
    parallelism = spark.sparkContext.defaultParallelism
    # A file of a few megabytes usually has a single row group, so all its rows would land in one partition.
    return (
        df.repartition(parallelism)
        if len(df.inputFiles()) < df.rdd.getNumPartitions() < parallelism
        else df
    )


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other columns are pruned and can't collide with intermediate columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text("text").alias("text"),
    )


def filter_by_keys(
    docs: DataFrame, join_keys: Mapping[str, Column], lookup: LookupTable, how: str
) -> DataFrame:
    """Filter ``docs`` with a 'left_semi' or 'left_anti' join to ``lookup`` on ``join_keys``, leaving rows unchanged."""
    keyed_docs = docs.select(
        F.struct("*").alias("document"),
        *(key.alias(name) for name, key in join_keys.items()),
    )
    return lookup.attach(keyed_docs, list(join_keys), how).select("document.*")
