"""Shard documents by extendible hashing, using only built-in Spark functions.

A row's address is a 1 bit followed by the bits of its hash. A bucket is an address prefix read as an integer:
the whole corpus is bucket 1, and bucket ``b`` splits into ``2b`` and ``2b + 1``. Only oversized buckets
split, so documents in all other shards keep their assignment as the corpus grows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.operators.joins import LookupTable
from modelyard.operators.ordering import with_row_numbers
from modelyard.session import checkpoint
from modelyard.sources.files import write_and_reload

HASH_BITS = 62
SHARD_BYTES = 32 * 1024 * 1024

# Number of split levels resolved by each aggregation pass.
_BITS_PER_PASS = 12


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard``, ``hash_prefix`` (a bit string) and ``n_bytes`` columns, replacing any with those names.

    A shard holds at most ``max_bytes`` of UTF-8 text, or a single oversized document. Null text counts as zero
    bytes. The hash covers ``doc_id`` and ``text``, so duplicate texts and duplicate or null ids don't cause skew.
    Rows equal in both share a bucket; if it overflows, it is chained across several shards.
    Empty input gives no shards.
    """
    directory_df = build_directory(docs, max_bytes)
    is_overflowing = (F.col("bytes") > max_bytes) & (F.col("rows") > 1)
    num_buckets, num_overflowing = directory_df.agg(
        F.count("*"), F.count_if(is_overflowing)
    ).first()
    bucketed_df = _assign_buckets(
        docs.select(F.struct("*").alias("document"), *_entry()),
        directory_df,
        num_buckets.bit_length(),
    )
    paged_df = bucketed_df.filter(~is_overflowing).withColumn("page", F.lit(0))
    if num_overflowing:
        paged_df = paged_df.unionByName(
            _assign_overflow_pages(bucketed_df.filter(is_overflowing), max_bytes)
        )

    prefix = F.substr(F.bin("bucket"), F.lit(2))
    shard = F.concat(
        F.lit("b"),
        prefix,
        F.when(F.col("page") > 0, F.concat(F.lit("-"), "page")).otherwise(""),
    )
    document = (
        F.col("document").withField("shard", shard).withField("hash_prefix", prefix)
    )
    return paged_df.select(
        document.withField("n_bytes", F.col("n_bytes")).alias("document")
    ).select("document.*")


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one Parquet file per shard under ``<path>/shard=<name>`` and return the reloaded rows."""
    return write_and_reload(
        assign_shards(docs, max_bytes).repartition("shard"),
        path,
        partition_by=["shard"],
    )


def build_directory(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return the non-empty leaf buckets, with columns ``bucket``, ``depth`` (in bits), ``bytes`` and ``rows``.

    The texts are scanned once. Later passes process only the hashes and sizes in buckets that are still oversized.
    """
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte.")
    entries_df = checkpoint(docs.select(*_entry()))
    pending_df, leaf_dfs = entries_df, []
    for min_depth in range(0, HASH_BITS + 1, _BITS_PER_PASS):
        max_depth = min(min_depth + _BITS_PER_PASS - 1, HASH_BITS)
        buckets_df = checkpoint(
            _find_reachable_buckets(pending_df, min_depth, max_depth, max_bytes)
        )
        leaf_dfs.append(buckets_df.filter(~F.col("splits")).drop("splits"))
        oversized_df = buckets_df.filter(
            F.col("splits") & (F.col("depth") == max_depth)
        ).select("bucket")
        if oversized_df.isEmpty():
            break
        pending_df = LookupTable(oversized_df).attach(
            entries_df.withColumn("bucket", _bucket_at_depth(max_depth)),
            ["bucket"],
            "left_semi",
        )
    return reduce(DataFrame.unionByName, leaf_dfs)


def _entry() -> tuple[Column, Column]:
    address = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS) + (
        1 << HASH_BITS
    )
    return address.alias("address"), F.coalesce(F.octet_length("text"), F.lit(0)).cast(
        "long"
    ).alias("n_bytes")


def _bucket_at_depth(depth: Column | int, address_col: str = "address") -> Column:
    return F.call_function("shiftright", F.col(address_col), HASH_BITS - F.lit(depth))


def _find_reachable_buckets(
    entries_df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets from ``min_depth`` to ``max_depth`` whose parent splits, each with its own ``splits`` flag."""
    deepest_buckets_df = entries_df.groupBy(_bucket_at_depth(max_depth)).agg(
        F.sum("n_bytes").alias("bytes"),
        F.count("*").alias("rows"),
        F.min("address").alias("first"),
        F.max("address").alias("last"),
    )
    buckets_df = (
        deepest_buckets_df.withColumn(
            "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        .groupBy(_bucket_at_depth(F.col("depth"), "first").alias("bucket"), "depth")
        .agg(
            F.sum("bytes").alias("bytes"),
            F.sum("rows").alias("rows"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    sibling_window = Window.partitionBy(F.shiftright("bucket", 1))
    parent_is_splittable = F.min("first").over(sibling_window) < F.max("last").over(
        sibling_window
    )
    is_reachable = (F.col("depth") == 0) | (
        (F.sum("bytes").over(sibling_window) > max_bytes) & parent_is_splittable
    )
    should_split = (F.col("bytes") > max_bytes) & (F.col("first") < F.col("last"))
    flagged_df = buckets_df.select(
        "bucket",
        "depth",
        "bytes",
        "rows",
        should_split.alias("splits"),
        is_reachable.alias("reached"),
    )
    return flagged_df.filter("reached").drop("reached")


def _assign_buckets(
    entries_df: DataFrame, directory_df: DataFrame, global_depth: int
) -> DataFrame:
    """Add each row's bucket using a lookup table keyed on the first ``global_depth`` bits of the hash.

    Shallow buckets span several slots and deeper ones share a slot, so one deep bucket doesn't double the table.
    """
    min_address = F.call_function(
        "shiftleft", F.col("bucket"), HASH_BITS - F.col("depth")
    )
    num_slots = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.greatest(global_depth - F.col("depth"), F.lit(0)),
    )
    first_slot = _bucket_at_depth(global_depth, "lowest")
    slots_df = (
        directory_df.withColumn("lowest", min_address)
        .withColumn(
            "slot", F.explode(F.sequence(first_slot, first_slot + num_slots - 1))
        )
        .groupBy("slot")
        .agg(F.collect_list(F.struct(*directory_df.columns)).alias("buckets"))
    )
    joined_df = LookupTable(slots_df).attach(
        entries_df.withColumn("slot", _bucket_at_depth(global_depth)), ["slot"]
    )
    matching_bucket = F.get(
        F.filter(
            "buckets", lambda entry: entry.bucket == _bucket_at_depth(entry.depth)
        ),
        0,
    )
    return joined_df.select("document", "n_bytes", matching_bucket.alias("own")).select(
        "document", "n_bytes", "own.*"
    )


def _assign_overflow_pages(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Distribute each bucket's duplicate rows across numbered overflow pages that fit within ``max_bytes``."""
    with_ids_df = checkpoint(rows.withColumn("copy", F.monotonically_increasing_id()))
    rows_per_page = F.greatest(F.floor(max_bytes / F.col("n_bytes")), F.lit(1))
    numbered_df = with_row_numbers(with_ids_df, ["bucket"], ["copy"], "number")
    return numbered_df.withColumn(
        "page", F.floor((F.col("number") - 1) / rows_per_page)
    ).drop("copy", "number")
