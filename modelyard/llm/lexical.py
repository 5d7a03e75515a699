"""Exact top-k lexical search with integer BM25 scores.

Each document is encoded as a sparse vector with one impact score per query term it contains, and its BM25 score is
the inner product with the query's IDF weights. Each task sorts its vectors by norm and searches them in buckets (see
``norm_buckets``). The corpus is scanned once per query block, and the full search shuffles neither texts nor vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.sampling import DEFAULT_SEED
from modelyard.llm import ragged
from modelyard.llm.corpus import select_id_and_text, sanitize_text
from modelyard.llm.norm_buckets import SparseVectors, TopKInnerProducts
from modelyard.llm.runtime import split_batches_by_bytes
from modelyard.operators.ordering import with_running_totals, top_n_rows
from modelyard.session import checkpoint
from modelyard.shipping import ship_package
from modelyard.sources.tables import create_small_dataframe

# Memory limit for a broadcast block of queries. A block can exceed it by the size of its last query.
QUERY_BLOCK_BYTES = 16 * 1024 * 1024

# Target number of impact scores per bucket.
BUCKET_IMPACTS = 128 * 1024

# The pilot search samples 1 in PILOT_RATIO vectors, so the full search finds about PILOT_RATIO * k hits per query.
PILOT_RATIO = 32

# Lowercases term bytes and maps all others to 0. Terms are runs of ASCII letters, digits and non-ASCII bytes.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()

_RESULT_SCHEMA = "item_id long, rank int, doc_id long, score long"
_POSITIVE_SCORE_BOUND = (-1, 2, 0)


@dataclass(frozen=True)
class BM25Params:
    """The BM25 parameters ``k1`` and ``b``, scaled by 100.

    Given N non-empty documents with L terms in total, a document with n terms has the length normalization factor
    ``m = 100 - b + b n N div L``. A term with term frequency tf has the impact ``10^9 tf div (1000 tf + k1 m / 10)``,
    and a term with document frequency df has the IDF weight ``floor(1000 ln((2 N + 2) / (2 df + 1)))``.
    """

    k1: int = 200
    b: int = 50

    def __post_init__(self):
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError("k1 can't be negative, and b lies from 0 to 100.")

    def impacts(
        self, term_freqs: Column, length: Column, documents: int, total_length: int
    ) -> Column:
        """Compute the impact score for each of a document's term frequencies."""
        scaled_length = length.cast("decimal(19, 0)") * F.lit(self.b * documents).cast(
            "decimal(18, 0)"
        )
        length_norm = (
            100 - self.b + F.call_function("div", scaled_length, F.lit(total_length))
        )

        def compute_impact(tf: Column, m: Column) -> Column:
            return F.call_function(
                "div", tf.cast("long") * 10**10, tf.cast("long") * 10**4 + self.k1 * m
            )

        return F.zip_with(
            term_freqs, F.array_repeat(length_norm, F.size(term_freqs)), compute_impact
        )

    @staticmethod
    def weight(doc_freq: int, documents: int) -> int:
        """Compute the IDF weight of a term from its document frequency and the number of documents."""
        return math.floor(1000 * math.log((2 * documents + 2) / (2 * doc_freq + 1)))


def search(
    queries: DataFrame, docs: DataFrame, k: int = 50, scoring: BM25Params = BM25Params()
) -> DataFrame:
    """Return the top ``k`` documents per query (``item_id``, ``text``), with 1-based ``rank``, ``doc_id`` and ``score``.

    Query terms are deduplicated. Only positive scores are returned, with ties broken by ascending id, nulls first.
    Null or empty texts have no terms, so they never match and are excluded from corpus statistics. Long texts are
    not truncated. Query rows with the same id, including null, are merged into one query. Document rows are not
    deduplicated. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("At least one document must be asked for.")
    spark = docs.sparkSession
    ship_package(spark)
    texts = select_id_and_text(docs)
    block_results = [
        _search_block(block, texts, k, scoring) for block in _iter_query_blocks(queries)
    ]
    return reduce(
        DataFrame.union,
        block_results,
        create_small_dataframe(spark, [], _RESULT_SCHEMA),
    )


def split_terms(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Tokenize the texts, returning a flat array of terms and each text's offsets into it."""
    data, offsets = ragged.unpack(texts)
    lowercased = np.frombuffer(
        data.tobytes().translate(_TERM_TRANSLATION_TABLE), np.uint8
    )
    is_term_byte = lowercased != 0
    is_boundary = np.ones(len(lowercased) + 1, bool)
    is_boundary[1:-1] = is_term_byte[1:] != is_term_byte[:-1]
    is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    term_indices = np.flatnonzero(is_term_byte[run_offsets[:-1]])
    return ragged.pack(lowercased, run_offsets).take(term_indices), np.searchsorted(
        run_offsets[term_indices], offsets
    )


def _iter_query_blocks(queries: DataFrame) -> Iterator[pa.Table]:
    """Yield distinct (``item_id``, ``term``) pairs in size-bounded blocks, never splitting a query across blocks."""

    def explode_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            terms, offsets = split_terms(batch["text"])
            item_ids = batch["item_id"].take(ragged.segment_ids(offsets))
            yield pa.record_batch(
                {"item_id": item_ids, "term": terms.cast(pa.binary())}
            )

    query_texts = queries.select(
        F.col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    query_terms = checkpoint(
        query_texts.mapInArrow(explode_terms, "item_id long, term binary").distinct()
    )
    query_sizes = query_terms.groupBy("item_id").agg(
        F.sum(F.length("term") + 32).alias("bytes")
    )
    block_id = F.floor((F.col("bytes_so_far") - F.col("bytes")) / QUERY_BLOCK_BYTES)
    ids = F.col("item_id")
    id_ranges = (
        with_running_totals(query_sizes, [], [ids], "bytes")
        .groupBy(block_id)
        .agg(F.min(ids), F.max(ids), F.some(ids.isNull()))
    )
    for _, min_id, max_id, has_null in id_ranges.collect():
        yield query_terms.filter(
            F.coalesce(ids.between(min_id, max_id), ids.isNull() & has_null)
        ).toArrow()


def _search_block(
    query_terms: pa.Table, texts: DataFrame, k: int, scoring: BM25Params
) -> DataFrame:
    spark = texts.sparkSession
    query_terms = query_terms.sort_by("item_id")
    item_ids = (
        query_terms["item_id"]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
    )
    terms = (
        query_terms["term"].combine_chunks().cast(pa.large_binary()).dictionary_encode()
    )
    term_counts = checkpoint(_count_terms(texts, terms.dictionary))
    num_docs, total_length, doc_freqs = _compute_corpus_stats(
        term_counts, len(terms.dictionary)
    )
    if not num_docs:
        return create_small_dataframe(spark, [], _RESULT_SCHEMA)

    idf = np.array(
        [scoring.weight(doc_freq, num_docs) for doc_freq in doc_freqs.tolist()],
        np.int64,
    )
    term_ids = terms.indices.to_numpy()
    query_vectors = SparseVectors(
        term_ids, idf[term_ids], ragged.run_offsets(item_ids.indices.to_numpy())
    )
    impacts = scoring.impacts(
        F.col("frequencies"), F.col("length"), num_docs, total_length
    )
    doc_vectors = term_counts.filter(F.size("terms") > 0).select(
        "doc_id", "terms", impacts.alias("impacts")
    )
    top_hits = _find_top_k_hits(
        doc_vectors, term_counts.rdd.getNumPartitions(), query_vectors, len(idf), k
    )
    id_lookup = spark.createDataFrame(
        pa.table(
            {
                "query": np.arange(len(item_ids.dictionary)),
                "item_id": item_ids.dictionary,
            }
        )
    )
    return checkpoint(
        top_hits.join(F.broadcast(id_lookup), "query").select(
            "item_id", "rank", "doc_id", "score"
        )
    )


def _count_terms(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each document's ``length`` and the ids (``terms``) and ``frequencies`` of its in-vocabulary terms."""
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_size = len(broadcast_vocab.value)
        for batch in split_batches_by_bytes(batches):
            terms, offsets = split_terms(batch["text"])
            term_ids = (
                pc.index_in(terms, broadcast_vocab.value).fill_null(-1).to_numpy()
            )
            doc_term_keys, term_freqs = np.unique(
                (ragged.segment_ids(offsets) * vocab_size + term_ids)[term_ids >= 0],
                return_counts=True,
            )
            doc_offsets = np.searchsorted(
                doc_term_keys, np.arange(len(offsets)) * vocab_size
            ).astype(np.int32)
            list_arrays = (
                pa.ListArray.from_arrays(doc_offsets, flat.astype(np.int32))
                for flat in (doc_term_keys % vocab_size, term_freqs)
            )
            yield pa.record_batch(
                [batch["doc_id"], np.diff(offsets), *list_arrays], column_names
            )

    column_names = ["doc_id", "length", "terms", "frequencies"]
    return texts.mapInArrow(
        count_partition,
        "doc_id long, length long, terms array<int>, frequencies array<int>",
    )


def _compute_corpus_stats(
    term_counts: DataFrame, size: int
) -> tuple[int, int, np.ndarray]:
    """Return the number of non-empty documents, their total length and each vocabulary term's document frequency."""
    # Append a sentinel term to every non-empty document so that one aggregation computes all three statistics.
    postings = term_counts.filter(F.col("length") > 0).select(
        "length", F.explode(F.array_append("terms", size)).alias("term")
    )
    totals = (
        postings.groupBy("term")
        .agg(F.count("*").alias("holders"), F.sum("length").alias("length"))
        .toArrow()
    )
    doc_freqs, lengths = np.zeros((2, size + 1), np.int64)
    doc_freqs[totals["term"].to_numpy()] = totals["holders"].to_numpy()
    lengths[totals["term"].to_numpy()] = totals["length"].to_numpy()
    return int(doc_freqs[size]), int(lengths[size]), doc_freqs[:size]


def _find_top_k_hits(
    doc_vectors: DataFrame,
    num_partitions: int,
    query_vectors: SparseVectors,
    vocab_size: int,
    k: int,
) -> DataFrame:
    """Return the top ``k`` hits for each ``query``, with their ``rank``.

    A query's k-th best hit in a sample is a lower bound on its k-th best hit overall. A pilot search on a sample
    therefore gives every task an initial pruning threshold, so shuffle volume doesn't grow with the number of tasks.
    """
    thresholds = np.tile(
        np.array(_POSITIVE_SCORE_BOUND, np.int64), (len(query_vectors.offsets) - 1, 1)
    )
    if pilot_partitions := num_partitions // PILOT_RATIO:
        sample = doc_vectors.sample(1 / PILOT_RATIO, DEFAULT_SEED).repartition(
            pilot_partitions
        )
        kth_hits = (
            _find_top_k_hits(sample, pilot_partitions, query_vectors, vocab_size, k)
            .filter(F.col("rank") == k)
            .toArrow()
        )
        thresholds[kth_hits["query"].to_numpy()] = np.column_stack(
            [-kth_hits["score"].to_numpy(), _id_sort_keys(kth_hits["doc_id"])]
        )
    broadcast_args = doc_vectors.sparkSession.sparkContext.broadcast(
        (query_vectors, vocab_size, k, thresholds)
    )
    bucket_impacts = BUCKET_IMPACTS

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopKInnerProducts(*broadcast_args.value)
        for batch in batches:
            offsets = ragged.lengths_to_offsets(
                batch["terms"].value_lengths().to_numpy()
            )
            for bucket in (
                batch[rows] for rows in ragged.balanced_slices(offsets, bucket_impacts)
            ):
                if len(top_k.within_reach(bucket["norm"][0].as_py())):
                    top_k.offer(
                        _to_sparse_vectors(bucket), _id_sort_keys(bucket["doc_id"])
                    )
        neg_scores, has_id, doc_ids = np.vstack(top_k.hits).T
        query_indices = np.repeat(
            np.arange(len(top_k.hits)), list(map(len, top_k.hits))
        )
        yield pa.record_batch(
            {
                "query": query_indices,
                "doc_id": pa.array(doc_ids, mask=has_id == 0),
                "score": -neg_scores,
            }
        )

    norm = F.sqrt(
        F.aggregate("impacts", F.lit(0.0), lambda acc, impact: acc + impact * impact)
    )
    sorted_by_norm = doc_vectors.withColumn("norm", norm).sortWithinPartitions(
        F.desc("norm")
    )
    hits = sorted_by_norm.mapInArrow(
        search_partition, "query long, doc_id long, score long"
    )
    return top_n_rows(hits, [F.desc("score"), "doc_id"], k, ["query"])


def _to_sparse_vectors(rows: pa.RecordBatch) -> SparseVectors:
    flat_arrays = (rows[name].flatten().to_numpy() for name in ("terms", "impacts"))
    return SparseVectors(
        *flat_arrays,
        ragged.lengths_to_offsets(rows["terms"].value_lengths().to_numpy()),
    )


def _id_sort_keys(ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return an (is not null, value) sort key for each id, so that nulls sort first."""
    return np.column_stack(
        [ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()]
    )
