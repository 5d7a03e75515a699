"""Approximate nearest neighbour search using shifted Hilbert curves.

All vectors are sorted along each of several curves using range partitioning. A query's candidates are the vectors
within a window of its position on any curve, ranked by exact distance. The window size is calibrated: it is the
smallest that reaches the target recall on a sample of the queries, whose true neighbours are found by brute
force. It stays small for clustered vectors and approaches a full table scan for unstructured vectors, where no
index can help.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.sampling import DEFAULT_SEED, uniform
from modelyard.llm import ragged
from modelyard.llm.hilbert import HilbertCurves
from modelyard.llm.runtime import checkpoint_and_clean_shuffles
from modelyard.operators.joins import LookupTable
from modelyard.operators.ordering import with_row_numbers, top_n_rows
from modelyard.session import checkpoint
from modelyard.shipping import ship_package
from modelyard.sources.tables import create_small_dataframe

# Number of consecutive curve positions whose vectors a task holds in memory at a time.
BLOCK_ROWS = 4096
GRID_SAMPLE_ROWS = 2048
MIN_WINDOW = 32

_QUERIES_PER_MATMUL = 256
_MATCH_SCHEMA = "asked long, point long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double, window long, sample_recall double"


class _Points(NamedTuple):
    """The columns of an Arrow record batch as NumPy arrays."""

    point: np.ndarray
    vec_id: np.ndarray
    position: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> _Points:
        scalar_columns = (
            rows[name].fill_null(0).to_numpy() for name in cls._fields[:-1]
        )
        return cls(*scalar_columns, _to_matrix(rows["embedding"]))


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    curves: int = 6,
    axes: int = 12,
    target_recall: float = 0.97,
    sample_queries: int = 256,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find the approximate ``k`` nearest candidates for each query. Both inputs have ``vec_id`` and ``embedding``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the Euclidean distance as ``score``. Ties are broken by
    the smaller id, and a query's own id is excluded. Every row also reports the ``window`` searched on each side,
    and the ``sample_recall`` it achieves on up to ``sample_queries`` queries.

    A row is dropped if its id or vector is null, or if the vector is zero or has a null or non-finite component.
    Vectors of different dimensions aren't comparable, so each dimension is searched separately. Duplicates of an id
    and dimension are resolved to the lexicographically smallest vector. The result is empty if either input is.
    """
    if min(k, curves, axes, sample_queries) < 1 or not 0 < target_recall <= 1:
        raise ValueError(
            "Counts must be positive, and the recall above 0 and at most 1."
        )
    spark = candidates.sparkSession
    ship_package(spark)
    vector_type = _narrowest_float_type(
        _filter_valid_vectors(candidates).union(_filter_valid_vectors(queries))
    )
    query_dims, candidate_dims = (
        _filter_valid_vectors(df).select(F.size("embedding")).distinct()
        for df in (queries, candidates)
    )

    def search(length: int) -> DataFrame:
        query_df, candidate_df = (
            _deduplicate_by_id(df, length, vector_type) for df in (queries, candidates)
        )
        return _search_for_dimension(
            checkpoint(query_df),
            candidate_df,
            k,
            curves,
            axes,
            target_recall,
            sample_queries,
            seed,
        )

    results = (
        search(length) for (length,) in query_dims.intersect(candidate_dims).collect()
    )
    return reduce(
        DataFrame.union, results, create_small_dataframe(spark, [], _RESULT_SCHEMA)
    )


def _search_for_dimension(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    curves: int,
    axes: int,
    target_recall: float,
    sample_size: int,
    seed: int,
) -> DataFrame:
    # Fetch one extra neighbour because a query may match itself. Further duplicates of a vector can't rank that high,
    # and queries with identical vectors are deduplicated into a single point with a null id.
    fetch_k = k + 1
    combined = candidates.unionByName(queries.drop("vec_id"), allowMissingColumns=True)
    ranked = top_n_rows(
        combined.withColumn("is_query", _is_query()),
        ["vec_id"],
        fetch_k,
        ["embedding", "is_query"],
    )
    points = ranked.filter(~_is_query() | (F.col("rank") == 1)).select(
        "vec_id", "embedding"
    )
    points = checkpoint_and_clean_shuffles(
        points.withColumn("point", F.monotonically_increasing_id())
    )
    query_points = points.filter(_is_query())

    grid_sample = (
        points.orderBy(uniform(seed, "grid", "vec_id", "embedding"))
        .limit(GRID_SAMPLE_ROWS)
        .toArrow()
    )
    positions = _compute_curve_positions(
        points,
        HilbertCurves(
            _to_matrix(grid_sample["embedding"].combine_chunks()), curves, axes, seed
        ),
    )
    sample = query_points.orderBy(uniform(seed, "recall", "embedding")).limit(
        sample_size
    )
    gaps = _compute_true_neighbour_gaps(sample, points, positions, fetch_k)
    window = max(
        MIN_WINDOW, 2 * fetch_k, int(np.quantile(gaps, target_recall, method="higher"))
    )

    matches = _search_windows(
        points, positions, curves, window, fetch_k
    ).dropDuplicates(["asked", "point"])
    top_matches = top_n_rows(matches, ["score", "vec_id"], fetch_k, ["asked"])
    nearest = F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("nearest")
    neighbours = top_matches.groupBy(F.col("asked").alias("point")).agg(nearest)
    results = LookupTable(
        query_points.join(neighbours, "point").select("embedding", "nearest")
    ).attach(queries, ["embedding"], "inner")
    top_k = F.slice(
        F.filter("nearest", lambda neighbour: neighbour.vec_id != F.col("vec_id")), 1, k
    )
    return results.select(
        F.col("vec_id").alias("query_id"), F.posexplode(top_k).alias("place", "near")
    ).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "near.vec_id",
        "near.score",
        F.lit(window).cast("long").alias("window"),
        F.lit(float(np.mean(gaps <= window))).alias("sample_recall"),
    )


def _is_query() -> Column:
    return F.col("vec_id").isNull()


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0, so that equal vectors are byte-identical.
    embedding = F.transform(
        "embedding", lambda value: value.cast("double") + 0.0
    ).alias("embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_df.select(F.col("vec_id").cast("long").alias("vec_id"), embedding)


def _narrowest_float_type(vectors: DataFrame) -> str:
    """Return the type to shuffle vectors in: single precision if lossless. Distances always use double precision."""
    needs_double = F.exists(
        "embedding", lambda value: value.cast("float").cast("double") != value
    )
    return "array<double>" if vectors.filter(needs_double).count() else "array<float>"


def _deduplicate_by_id(vectors: DataFrame, length: int, vector_type: str) -> DataFrame:
    valid_df = _filter_valid_vectors(
        vectors.filter(F.size("embedding") == F.lit(length))
    )
    return valid_df.groupBy("vec_id").agg(
        F.min(F.col("embedding").cast(vector_type)).alias("embedding")
    )


def _compute_curve_positions(points: DataFrame, curves: HilbertCurves) -> DataFrame:
    """Return each point's ``position`` on each ``curve``. Only the keys are sorted; the vectors aren't shuffled."""

    def compute_keys(vectors: pa.Array) -> pa.Array:
        return pa.array(list(curves.keys(_to_matrix(vectors))), pa.list_(pa.int64()))

    curve_keys = F.posexplode(
        F.arrow_udf(compute_keys, "array<long>")("embedding")
    ).alias("curve", "key")
    keyed = checkpoint(
        points.select(
            "point", "vec_id", F.xxhash64("embedding").alias("digest"), curve_keys
        )
    )
    numbered = with_row_numbers(
        keyed, ["curve"], ["key", "digest", "vec_id"], "position"
    )
    return checkpoint_and_clean_shuffles(numbered.select("point", "curve", "position"))


def _compute_true_neighbour_gaps(
    sample: DataFrame, points: DataFrame, positions: DataFrame, fetch_k: int
) -> np.ndarray:
    """Return the smallest position gap across all curves between each sampled query and each of its true neighbours."""
    rows = (
        sample.withColumn("position", F.lit(0))
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )
    broadcast_queries = points.sparkSession.sparkContext.broadcast(_Points.of(rows))

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest_in_block(
                broadcast_queries.value, _Points.of(batch), 0, fetch_k
            )

    matches = (
        points.filter(~_is_query())
        .withColumn("position", F.lit(0))
        .mapInArrow(scan_partition, _MATCH_SCHEMA)
    )
    # Exclude zero-distance matches: a query's own vector is always adjacent to it and would inflate the recall.
    ground_truth = checkpoint(
        top_n_rows(matches, ["score", "vec_id"], fetch_k, ["asked"]).filter(
            F.col("score") > 0
        )
    )
    query_positions = positions.withColumnsRenamed(
        {"point": "asked", "position": "start"}
    ).join(F.broadcast(ground_truth), "asked")
    gap = F.min(F.abs(F.col("position") - F.col("start"))).alias("gap")
    gaps = (
        positions.join(F.broadcast(query_positions), ["point", "curve"])
        .groupBy("asked", "point")
        .agg(gap)
        .toArrow()["gap"]
    )
    return gaps.to_numpy() if len(gaps) else np.zeros(1)


def _search_windows(
    points: DataFrame, positions: DataFrame, curves: int, window: int, fetch_k: int
) -> DataFrame:
    """Search the curves sequentially, so that executor disks hold only one shuffle of the vectors at a time."""
    position_map = F.map_from_entries(
        F.collect_list(F.struct("curve", "position"))
    ).alias("positions")
    positioned = checkpoint_and_clean_shuffles(
        points.join(positions.groupBy("point").agg(position_map), "point")
    )
    count = positioned.count()
    curve_dfs = (
        positioned.select(*points.columns, F.col("positions")[curve].alias("position"))
        for curve in range(curves)
    )
    return reduce(
        DataFrame.union,
        (
            checkpoint_and_clean_shuffles(_search_curve(df, count, window, fetch_k))
            for df in curve_dfs
        ),
    )


def _search_curve(
    points: DataFrame, count: int, window: int, fetch_k: int
) -> DataFrame:
    """Replicate each query to the blocks its window overlaps, then stream the queries against each block."""

    def block_at(offset: int) -> Column:
        return F.floor((F.col("position") + offset) / BLOCK_ROWS)

    window_blocks = F.sequence(
        F.greatest(block_at(-window), F.lit(0)),
        F.least(block_at(window), F.lit(count // BLOCK_ROWS)),
    )
    blocks = F.explode(
        F.when(_is_query(), window_blocks).otherwise(F.array(block_at(0)))
    )
    rows = points.select("*", _is_query().alias("is_query"), blocks.alias("block"))

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_block_id = block = None
        for (block_id, is_query), runs in itertools.groupby(
            _iter_block_runs(batches), lambda run: run[0]
        ):
            if not is_query:
                loaded_block_id = block_id
                block = _Points.of(pa.concat_batches([batch for _, batch in runs]))
            elif block_id == loaded_block_id:
                for _, batch in runs:
                    yield from _find_nearest_in_block(
                        _Points.of(batch), block, window, fetch_k
                    )

    return (
        rows.repartition("block")
        .sortWithinPartitions("block", "is_query")
        .mapInArrow(search_partition, _MATCH_SCHEMA)
    )


def _iter_block_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        keys = [
            batch[name].to_numpy(zero_copy_only=False) for name in ("block", "is_query")
        ]
        for start, stop in itertools.pairwise(ragged.run_offsets(*keys)):
            yield tuple(key[start] for key in keys), batch[start:stop]


def _find_nearest_in_block(
    queries: _Points, block: _Points, window: int, fetch_k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's nearest rows in the block, restricted to its window.

    A matrix product approximates all distances up to rounding error. Those that could rank in the top ``fetch_k``
    are recomputed from the coordinate differences, and the recomputed values are returned.
    """
    centroid = block.vectors.mean(axis=0)
    centred = block.vectors - centroid
    sq_norms = np.square(centred).sum(axis=1)
    for start in range(0, len(queries.point), _QUERIES_PER_MATMUL):
        chunk = _Points(
            *(values[start : start + _QUERIES_PER_MATMUL] for values in queries)
        )
        in_window = np.abs(chunk.position[:, None] - block.position) <= window
        approx = np.where(
            in_window, sq_norms - 2 * (chunk.vectors - centroid) @ centred.T, np.inf
        )
        kth = min(fetch_k, len(sq_norms)) - 1
        tolerance = 1e-12 * (
            np.square(chunk.vectors - centroid).sum(axis=1) + sq_norms.max()
        )
        query_idx, row_idx = np.nonzero(
            in_window
            & ~(
                approx
                > (np.partition(approx, kth, axis=1)[:, kth] + tolerance)[:, None]
            )
        )
        by_axis = zip(chunk.vectors.T, block.vectors.T, strict=True)
        score = np.sqrt(
            sum(
                np.square(query_coords[query_idx] - block_coords[row_idx])
                for query_coords, block_coords in by_axis
            )
        )
        order = np.lexsort((block.vec_id[row_idx], score, query_idx))
        top_idx = order[
            ragged.concat_ranges(0, np.diff(ragged.run_offsets(query_idx))) < fetch_k
        ]
        columns = [
            chunk.point[query_idx[top_idx]],
            block.point[row_idx[top_idx]],
            block.vec_id[row_idx[top_idx]],
            score[top_idx],
        ]
        yield pa.record_batch(columns, ["asked", "point", "vec_id", "score"])


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors), -1)
    )
