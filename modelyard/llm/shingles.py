"""Reduce documents to compact, globally ordered sets with the same overlaps as their shingle sets.

Two properties shrink the sets without changing any overlap. A shingle that occurs in only one document affects
only that document's set size. Shingles that occur in exactly the same documents, such as those of a copied
passage, can be merged into one *element* whose weight is the number of merged shingles.

Both cases are detected in one shuffle of about ten bytes per shingle. Each task reads a *block* of documents and
emits each distinct shingle once, with the id of the *group* of documents in the block that contain it. A shingle
present in every document therefore costs one entry per block. Shingles and elements are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from modelyard.functions.sampling import DEFAULT_SEED, uniform
from modelyard.llm import ragged
from modelyard.llm.corpus import select_id_and_text
from modelyard.llm.runtime import (
    BATCH_BYTES,
    checkpoint_and_clean_shuffles,
    coalesce_batches,
    prepare_text_workers,
    split_batches_by_bytes,
)
from modelyard.operators.joins import LookupTable
from modelyard.session import checkpoint

# Each bucket receives the shingles of about this much text and must fit in one task's memory.
TEXT_BYTES_PER_BUCKET = 8 * 1024 * 1024

# Block size grows for very large corpora, so a shingle that occurs in every block produces fewer entries.
_TARGET_NUM_BLOCKS = 2**15
_MAX_BLOCK_BYTES = 32 * 1024 * 1024

_DOCUMENT_TYPE = pa.struct(
    {
        "row": pa.int64(),
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "groups": pa.list_(pa.int64()),
    }
)
_POSTINGS_TYPE = pa.struct(
    {
        "block": pa.int64(),
        "documents": pa.int64(),
        "shingles": pa.binary(),
        "groups": pa.binary(),
    }
)
_ELEMENT_WEIGHT_TYPE = pa.struct(
    {"group": pa.int64(), "element": pa.int64(), "weight": pa.int64()}
)

# Document rows are shuffled together with the postings to avoid a second scan of the texts.
_SCANNED_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "document": _DOCUMENT_TYPE, "postings": _POSTINGS_TYPE}
)
_RESOLVED_SCHEMA = pa.schema(
    {"document": _DOCUMENT_TYPE, "share": _ELEMENT_WEIGHT_TYPE}
)


class ShingleSets(NamedTuple):
    """Per-document metadata and the reduced shingle sets used by the similarity join.

    ``documents`` has one row per input row: ``doc_id``, the set ``size``, and ``representative``, the smallest id
    with an identical set. ``sets`` has the representatives with enough shared shingles to reach the threshold:
    ``row``, ``doc_id``, ``size``, ``min_hash``, and ``items`` sorted by ascending frequency. Each item has
    ``frequency``, ``element``, ``weight``, and ``remaining``, the total weight of that item and all later ones.
    """

    documents: DataFrame
    sets: DataFrame


def build_shingle_sets(
    docs: DataFrame, shingle_size: int, threshold_pct: int
) -> ShingleSets:
    """Build sets of ``shingle_size``-word shingles, reduced for a join at ``threshold_pct`` percent similarity or more."""
    resolved = checkpoint_and_clean_shuffles(
        _resolve_shingles(select_id_and_text(docs), shingle_size)
    )
    documents = resolved.where(F.col("document").isNotNull()).select("document.*")
    is_matchable = F.col("doc_id").isNotNull() & (F.col("size") > 0)
    digest_groups = (
        documents.where(is_matchable)
        .groupBy("digest")
        .agg(
            F.min(F.struct("doc_id", "row")).alias("first"),
            F.count("*").alias("copies"),
        )
    )
    documents = LookupTable(
        digest_groups.where(F.col("copies") > 1).drop("copies")
    ).attach(documents, ["digest"])
    representative = F.coalesce(
        F.when(is_matchable, F.col("first.doc_id")), "doc_id"
    ).alias("representative")
    deduplicated = documents.where(
        is_matchable & (F.coalesce("first.row", "row") == F.col("row"))
    )
    partial_weights = resolved.where(F.col("share").isNotNull()).select("share.*")
    return ShingleSets(
        documents.select("doc_id", "size", representative),
        _build_ordered_sets(deduplicated, partial_weights, threshold_pct),
    )


def _build_ordered_sets(
    documents: DataFrame, partial_weights: DataFrame, threshold_pct: int
) -> DataFrame:
    doc_window = Window.partitionBy("row")
    has_min_overlap = 100 * F.col("shared") >= threshold_pct * F.col("size")
    weights = partial_weights.groupBy("group", "element").agg(
        F.sum("weight").alias("weight")
    )
    doc_elements = checkpoint(
        documents.select("row", "doc_id", "size", F.explode("groups").alias("group"))
        .join(weights, "group")
        .withColumn("shared", F.sum("weight").over(doc_window))
        .where(has_min_overlap)
        .drop("group", "shared")
    )
    frequencies = (
        doc_elements.groupBy("element", "weight")
        .agg(F.count("*").alias("frequency"))
        .where(F.col("frequency") > 1)
    )
    sort_cols = ("frequency", "element", "weight")
    suffix_window = doc_window.orderBy(*map(F.desc, sort_cols)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    # Weighted MinHash: higher-weight elements are more likely to be the minimum, so similar sets usually pick the same one.
    weighted_hash = -F.log1p(-uniform(DEFAULT_SEED, "min hash", "element")) / F.col(
        "weight"
    )
    return checkpoint(
        LookupTable(frequencies)
        .attach(doc_elements, ["element", "weight"], "inner")
        .withColumn("remaining", F.sum("weight").over(suffix_window))
        .groupBy("row", "doc_id", "size")
        .agg(
            F.sum("weight").alias("shared"),
            F.min_by("element", weighted_hash).alias("min_hash"),
            F.sort_array(F.collect_list(F.struct(*sort_cols, "remaining"))).alias(
                "items"
            ),
        )
        .where(has_min_overlap)
        .drop("shared")
    )


def _resolve_shingles(texts: DataFrame, shingle_size: int) -> DataFrame:
    spark = texts.sparkSession
    prepare_text_workers(spark)
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(
        math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET),
        spark.sparkContext.defaultParallelism,
    )
    block_bytes = min(
        max(text_bytes // _TARGET_NUM_BLOCKS, BATCH_BYTES), _MAX_BLOCK_BYTES
    )
    num_partitions = min(
        num_buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_bytes(
            coalesce_batches(batches, block_bytes), limit=block_bytes
        ):
            yield from _scan_block(block, shingle_size, num_buckets)

    # Sort so that a retried task builds the same blocks, regardless of the row order from an upstream shuffle.
    with_row_ids = texts.sortWithinPartitions("doc_id", "text").withColumn(
        "row", F.monotonically_increasing_id()
    )
    scanned = with_row_ids.mapInArrow(
        scan_partition, from_arrow_schema(_SCANNED_SCHEMA)
    ).repartitionById(num_partitions, F.col("bucket"))
    return scanned.groupBy("bucket").applyInArrow(
        _resolve_bucket, from_arrow_schema(_RESOLVED_SCHEMA)
    )


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (shingle hash, text index) pairs as two arrays, sorted by hash and then by text index."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    non_empty = np.flatnonzero(pc.binary_length(tokens).to_numpy())
    dict_encoded = tokens.dictionary_encode()
    hashes = ragged.hashes(dict_encoded.dictionary)[
        dict_encoded.indices.to_numpy()[non_empty]
    ]
    shingles, offsets = ragged.ngram_hashes(
        hashes, np.searchsorted(non_empty, token_lists.offsets.to_numpy()), shingle_size
    )
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    doc_indices = ragged.segment_ids(offsets)[order]
    distinct_indices = ragged.run_offsets(shingles, doc_indices)[:-1]
    return shingles[distinct_indices], doc_indices[distinct_indices]


def _scan_block(
    block: pa.RecordBatch, shingle_size: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    row_ids = block["row"].to_numpy()
    shingles, doc_indices = shingle_hashes(block["text"], shingle_size)
    posting_offsets = ragged.run_offsets(shingles)
    shingle_groups, groups, members = _assign_posting_groups(
        doc_indices, posting_offsets, len(row_ids)
    )

    digests = np.zeros((len(row_ids), 2), np.uint64)
    np.add.at(digests[:, 0], doc_indices, shingles)
    np.add.at(digests[:, 1], doc_indices, ragged.splitmix64(shingles))
    memberships = _hash_group_keys(
        row_ids[:1], groups[np.argsort(members, kind="stable")]
    ).view(np.int64)
    fields = [
        block["row"],
        block["doc_id"],
        np.bincount(doc_indices, minlength=len(row_ids)),
        ragged.pack(digests.ravel(), 2 * np.arange(len(row_ids) + 1)).cast(pa.binary()),
        pa.ListArray.from_arrays(
            ragged.lengths_to_offsets(np.bincount(members)), memberships
        ),
    ]
    yield _make_record_batch(
        _SCANNED_SCHEMA,
        bucket=pa.array(ragged.splitmix64(row_ids) % num_buckets, pa.int32()),
        document=_make_struct_array(_DOCUMENT_TYPE, fields),
    )

    distinct_shingles = shingles[posting_offsets[:-1]]
    bucket_ids = (distinct_shingles >> 32) * num_buckets >> 32
    bucket_offsets = ragged.run_offsets(bucket_ids)
    group_ids = shingle_groups.astype(np.min_scalar_type(groups.max()))
    fields = [
        np.full(len(bucket_offsets) - 1, value) for value in (row_ids[0], len(row_ids))
    ]
    fields += [
        ragged.pack(values, bucket_offsets).cast(pa.binary())
        for values in (distinct_shingles, group_ids)
    ]
    yield _make_record_batch(
        _SCANNED_SCHEMA,
        bucket=pa.array(bucket_ids[bucket_offsets[:-1]], pa.int32()),
        postings=_make_struct_array(_POSTINGS_TYPE, fields),
    )


def _assign_posting_groups(
    doc_indices: np.ndarray, posting_offsets: np.ndarray, num_docs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign a group id to each distinct posting list. Return each shingle's group and all (group, member) pairs.

    A single-document group uses that document's index as its id, so multi-document group ids start at ``num_docs``.
    """
    starts = posting_offsets[:-1]
    lengths = np.diff(posting_offsets)
    multi_doc = np.flatnonzero(lengths > 1)
    signatures = np.add.reduceat(
        ragged.splitmix64(np.arange(num_docs))[doc_indices], starts
    )[multi_doc]
    _, first_indices, signature_ids = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    shingle_groups = doc_indices[starts]
    shingle_groups[multi_doc] = num_docs + signature_ids
    representatives = multi_doc[first_indices]
    singletons = np.arange(num_docs)
    groups = np.append(
        singletons, np.repeat(shingle_groups[representatives], lengths[representatives])
    )
    return (
        shingle_groups,
        groups,
        np.append(
            singletons,
            doc_indices[
                ragged.concat_ranges(starts[representatives], lengths[representatives])
            ],
        ),
    )


def _resolve_bucket(table: pa.Table) -> pa.Table:
    """Count this bucket's shared shingles per (group, element) and pass document rows through.

    An element's id is the sum of the keys of all groups that contain the shingle.
    """
    batches = [
        _make_record_batch(
            _RESOLVED_SCHEMA, document=table["document"].drop_null().combine_chunks()
        )
    ]
    if len(postings := table["postings"].drop_null().combine_chunks()):
        data, offsets = ragged.unpack(postings.field("shingles"))
        shingles = data.view(np.uint64)
        source_rows = ragged.segment_ids(offsets // 8)
        block_ids, doc_counts = (
            postings.field(name).to_numpy() for name in ("block", "documents")
        )
        group_ids = _unpack_group_ids(postings.field("groups"), np.diff(offsets) // 8)

        order = np.argsort(shingles)
        block_counts = np.diff(ragged.run_offsets(shingles[order]))
        shared = order[
            np.repeat(block_counts > 1, block_counts)
            | (group_ids >= doc_counts[source_rows])[order]
        ]
        group_keys = _hash_group_keys(block_ids[source_rows[shared]], group_ids[shared])
        shingle_offsets = ragged.run_offsets(shingles[shared])
        elements = np.repeat(
            np.add.reduceat(group_keys, shingle_offsets[:-1]), np.diff(shingle_offsets)
        )
        pairs = pa.table(
            {"group": group_keys.view(np.int64), "element": elements.view(np.int64)}
        )
        counts = pairs.group_by(pairs.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        batches.append(
            _make_record_batch(
                _RESOLVED_SCHEMA,
                share=_make_struct_array(
                    _ELEMENT_WEIGHT_TYPE,
                    [column.to_numpy() for column in counts.columns],
                ),
            )
        )
    return pa.Table.from_batches(batches)


def _unpack_group_ids(packed: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Decode group ids, which each block packs in the narrowest integer type that fits them."""
    data, offsets = ragged.unpack(packed)
    widths = np.diff(offsets) // counts
    group_ids = np.empty(counts.sum(), np.uint32)
    for width in np.unique(widths):
        mask = widths == width
        group_ids[np.repeat(mask, counts)] = data[
            np.repeat(mask, np.diff(offsets))
        ].view(f"u{width}")
    return group_ids


def _hash_group_keys(block_ids: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    return ragged.splitmix64(ragged.splitmix64(block_ids) + group_ids.astype(np.uint64))


def _make_struct_array(struct_type: pa.StructType, fields: list) -> pa.StructArray:
    return pa.StructArray.from_arrays(fields, fields=list(struct_type))


def _make_record_batch(schema: pa.Schema, **columns: pa.Array) -> pa.RecordBatch:
    """Build a record batch, filling omitted columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema],
        schema,
    )
