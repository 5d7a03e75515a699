"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted over hashed features, one on the target corpus and one on the raw corpus. A
document's importance weight is the ratio of its probabilities under the two. Adding Gumbel noise to the log weights
and taking the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.sampling import DEFAULT_SEED, uniform
from modelyard.llm import ragged
from modelyard.llm.corpus import select_id_and_text, filter_by_keys, sanitize_text
from modelyard.llm.runtime import streaming_udf, split_batches_by_bytes
from modelyard.llm.votes import BATCH_BYTES, HashedTokens, DuplicateWeights
from modelyard.operators.joins import LookupTable
from modelyard.operators.ordering import with_row_numbers
from modelyard.session import checkpoint

NUM_BUCKETS = 2**14

# Pseudocount per bucket that smooths each model towards the other, so that rare features have little influence.
PRIOR_COUNT = 20

# Length normalization: the log ratio of a text's n features is divided by hypot(1, n / passage_features). A long text
# then scores like a passage of this many features with the same mix, so length doesn't dominate. Infinity disables it.
PASSAGE_FEATURES = 256

# Fraction trimmed from each tail when finding the bounds of a weight distribution, so that outliers don't shift them.
OUTLIER_FRACTION = 0.025

# Histogram bin width for the log weights of labelled texts, a tenth of the standard deviation of the Gumbel noise.
_WEIGHT_STEP = 0.125

_REPEAT_MARKER = np.uint64(1)
_RAW, _GOOD, _JUNK = range(3)


def fit_log_ratios(
    raw_df: DataFrame, target_df: DataFrame, buckets: int = NUM_BUCKETS
) -> np.ndarray:
    """Return the log ratio of each feature bucket's probability in ``target_df`` to its probability in ``raw_df``.

    Features are lowercase unigrams and bigrams of words and symbol runs. Duplicates and near-duplicates are
    downweighted to count once in total (see ``votes``). If either corpus has no words, all ratios are 1 (log 0).
    """
    texts_df = _select_role_and_text(raw_df, F.lit(_RAW)).union(
        _select_role_and_text(target_df, F.lit(_GOOD))
    )
    return _compute_log_ratios(
        *_count_features(texts_df, DuplicateWeights.count(texts_df), buckets)
    )


def fit_quality_filter(
    raw_df: DataFrame,
    labelled_df: DataFrame,
    buckets: int = NUM_BUCKETS,
    passage_features: float = PASSAGE_FEATURES,
) -> tuple[np.ndarray, float]:
    """Return the log ratios of good to raw texts, and the log weight threshold that separates good texts from junk.

    ``labelled_df`` holds texts from ``raw_df`` with a boolean ``good`` label. Duplicates and near-duplicates count
    once per label. Good texts are scored leave-one-out, as they would otherwise outscore similar unlabelled texts.
    With no good texts the threshold is negative infinity. ``raw_df`` is scanned twice, ``labelled_df`` three times,
    and no text is shuffled.
    """
    labelled_texts_df = _select_role_and_text(
        labelled_df.dropna(subset="good"), F.when(F.col("good"), _GOOD).otherwise(_JUNK)
    )
    texts_df = _select_role_and_text(raw_df, F.lit(_RAW)).union(labelled_texts_df)
    dup_weights = DuplicateWeights.count(texts_df)
    counts = _count_features(
        texts_df.filter(F.col("role") != _JUNK), dup_weights, buckets
    )
    if not counts.any(axis=1).all():
        return _compute_log_ratios(*counts), -math.inf
    return _compute_log_ratios(*counts), _find_threshold(
        *_build_log_weight_histograms(
            labelled_texts_df, dup_weights, counts, passage_features
        )
    )


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    size: int | None = None,
    least_log_weight: float = -math.inf,
    seed: int = DEFAULT_SEED,
    passage_features: float = PASSAGE_FEATURES,
) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, the noisy ``sampling_key`` and a ``keep`` flag for each input row.

    The rows with the ``size`` largest keys are kept. ``size`` defaults to the number of documents with a log weight
    of at least ``least_log_weight``. Pass the threshold from ``fit_quality_filter`` to filter out documents unlike
    the target; with neither a size nor a threshold, all rows are kept. The noise depends only on the seed, id and
    text, so duplicate rows tie and are kept or dropped together. Null or empty texts have a log weight of 0, long
    texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    log_weight = _log_weight(docs.sparkSession, log_ratios, passage_features)
    return _compute_keep_flags(docs, log_weight, size, least_log_weight, seed).drop(
        "row_key"
    )


def filter_by_resampling(
    docs: DataFrame,
    log_ratios: np.ndarray,
    size: int | None = None,
    least_log_weight: float = -math.inf,
    seed: int = DEFAULT_SEED,
    passage_features: float = PASSAGE_FEATURES,
) -> DataFrame:
    """Return the input rows that ``resample`` keeps, unchanged."""
    log_weight = _log_weight(docs.sparkSession, log_ratios, passage_features)
    rejected_df = _compute_keep_flags(
        docs, log_weight, size, least_log_weight, seed
    ).filter(~F.col("keep"))
    return filter_by_keys(
        docs,
        {"row_key": _row_key()},
        LookupTable(rejected_df.select("row_key").distinct()),
        "left_anti",
    )


def extract_hashed_features(
    tokens: HashedTokens, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each feature and the index of the text it belongs to.

    A token equal to either of the previous two is replaced with a repeat marker. Otherwise the bigrams of a
    repetitive text would spread over the buckets of ordinary bigrams and go undetected in a large corpus.
    """
    token_hashes = tokens.hashes
    text_ids = ragged.segment_ids(tokens.offsets)
    marked_hashes = token_hashes.copy()
    for lag in (1, 2):
        marked_hashes[lag:][
            (token_hashes[lag:] == token_hashes[:-lag])
            & (text_ids[lag:] == text_ids[:-lag])
        ] = _REPEAT_MARKER
    unigrams = ragged.splitmix64(marked_hashes)
    is_same_text = text_ids[1:] == text_ids[:-1]
    feature_hashes = np.append(
        unigrams, ragged.splitmix64(unigrams[:-1] + marked_hashes[1:])[is_same_text]
    )
    return ((feature_hashes >> 32) * buckets >> 32).view(np.int64), np.append(
        text_ids, text_ids[1:][is_same_text]
    )


def _select_role_and_text(docs: DataFrame, role: Column) -> DataFrame:
    return docs.select(role.alias("role"), sanitize_text("text").alias("text"))


def _sum_votes(column: str) -> Column:
    """Sum fractional weights, rounding so that the result doesn't depend on summation order."""
    return F.round(F.sum(column), 6).alias(column)


def _count_features(
    texts_df: DataFrame, dup_weights: DuplicateWeights, buckets: int
) -> np.ndarray:
    """Count features per bucket for the raw and the good texts, applying each text's duplicate weight."""
    broadcast_weights = texts_df.sparkSession.sparkContext.broadcast(dup_weights)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * buckets)
        for batch in split_batches_by_bytes(batches, limit=BATCH_BYTES):
            tokens = HashedTokens.of(batch["text"])
            roles = batch["role"].to_numpy()
            features, text_ids = extract_hashed_features(tokens, buckets)
            features += buckets * roles[text_ids]
            counts += np.bincount(
                features,
                broadcast_weights.value.of(tokens, roles)[text_ids],
                len(counts),
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        texts_df.mapInArrow(count_partition, "cell long, count double")
        .groupBy("cell")
        .agg(_sum_votes("count"))
        .toArrow()
    )
    return np.bincount(
        totals["cell"].to_numpy(), totals["count"].to_numpy(), 2 * buckets
    ).reshape(2, buckets)


def _compute_log_ratios(
    raw_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    if not raw_counts.any():
        return np.zeros(len(raw_counts))
    return _smoothed_log_ratio(
        target_counts, raw_counts * (target_counts.sum() / raw_counts.sum())
    )


def _smoothed_log_ratio(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return np.log((observed + PRIOR_COUNT) / (expected + PRIOR_COUNT))


def _sum_per_passage(
    ratios: np.ndarray, text_ids: np.ndarray, num_texts: int, passage_features: float
) -> np.ndarray:
    return np.bincount(text_ids, ratios, num_texts) / np.hypot(
        1, np.bincount(text_ids, minlength=num_texts) / passage_features
    )


def _log_weight(
    spark: SparkSession, log_ratios: np.ndarray, passage_features: float
) -> Column:
    broadcast_ratios = spark.sparkContext.broadcast(log_ratios)

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        features, text_ids = extract_hashed_features(
            HashedTokens.of(texts), len(broadcast_ratios.value)
        )
        return pa.array(
            _sum_per_passage(
                broadcast_ratios.value[features], text_ids, len(texts), passage_features
            )
        )

    return streaming_udf(compute_log_weights, "double", BATCH_BYTES)("text").alias(
        "log_weight"
    )


def _leave_one_out_log_ratios(
    features: np.ndarray,
    text_ids: np.ndarray,
    raw_counts: np.ndarray,
    target_counts: np.ndarray,
) -> np.ndarray:
    """Return the log ratio of each feature of the given target texts, excluding its own text from the target model."""
    _, inverse, own_counts = np.unique(
        text_ids * len(raw_counts) + features, return_inverse=True, return_counts=True
    )
    scales = (
        np.maximum(target_counts.sum() - np.bincount(text_ids), 0) / raw_counts.sum()
    )
    return _smoothed_log_ratio(
        np.maximum(target_counts[features] - own_counts[inverse], 0),
        raw_counts[features] * scales[text_ids],
    )


def _build_log_weight_histograms(
    labelled_texts_df: DataFrame,
    dup_weights: DuplicateWeights,
    counts: np.ndarray,
    passage_features: float,
) -> list[dict[float, float]]:
    """Return weighted log weight histograms for good and junk texts. Length normalization bounds the bin count."""
    broadcast_model = labelled_texts_df.sparkSession.sparkContext.broadcast(
        (dup_weights, counts, _compute_log_ratios(*counts))
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dup_weights, counts, log_ratios = broadcast_model.value
        for batch in split_batches_by_bytes(batches, limit=BATCH_BYTES):
            tokens = HashedTokens.of(batch["text"])
            roles = batch["role"].to_numpy()
            features, text_ids = extract_hashed_features(tokens, len(log_ratios))
            ratios = log_ratios[features]
            is_good = roles[text_ids] == _GOOD
            ratios[is_good] = _leave_one_out_log_ratios(
                features[is_good], text_ids[is_good], *counts
            )
            bins = np.rint(
                _sum_per_passage(ratios, text_ids, len(roles), passage_features)
                / _WEIGHT_STEP
            )
            yield pa.record_batch(
                {
                    "role": roles,
                    "log_weight": bins * _WEIGHT_STEP,
                    "vote": dup_weights.of(tokens, roles),
                }
            )

    scored_df = labelled_texts_df.mapInArrow(
        score_partition, "role int, log_weight double, vote double"
    )
    rows = (
        scored_df.groupBy("role", "log_weight")
        .agg(_sum_votes("vote"))
        .filter(F.col("vote") > 0)
        .collect()
    )
    return [
        {row.log_weight: row.vote for row in rows if row.role == role}
        for role in (_GOOD, _JUNK)
    ]


def _find_threshold(
    good_histogram: dict[float, float], junk_histogram: dict[float, float]
) -> float:
    """Return the midpoint of the upper junk bound and lower good bound, ignoring texts the best split misclassifies.

    If no junk is separable, the threshold is the lower bound of the good weights minus twice their range.
    """
    weights = sorted(good_histogram.keys() | junk_histogram.keys())
    n_good, n_junk = (
        np.array([counts.get(weight, 0) for weight in weights])
        for counts in (good_histogram, junk_histogram)
    )

    def trimmed_bounds(counts: np.ndarray) -> np.ndarray:
        return np.take(
            weights,
            np.searchsorted(
                counts.cumsum() / counts.sum(), [OUTLIER_FRACTION, 1 - OUTLIER_FRACTION]
            ),
        )

    below_split = (
        np.arange(len(weights)) < np.append(0, np.cumsum(n_good - n_junk)).argmin()
    )
    if below_split.any() and not below_split.all():
        return (
            float(
                trimmed_bounds(n_junk * below_split)[1]
                + trimmed_bounds(n_good * ~below_split)[0]
            )
            / 2
        )
    low, high = trimmed_bounds(n_good)
    return float(low - 2 * (high - low)) if low < high else -math.inf


def _row_key() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(sanitize_text("text")).alias("text_hash"),
    )


def _compute_keep_flags(
    docs: DataFrame,
    log_weight: Column,
    size: int | None,
    least_log_weight: float,
    seed: int,
) -> DataFrame:
    if size is not None and size < 0:
        raise ValueError("The size of a sample can't be negative.")
    gumbel = -F.log(
        -F.log(F.greatest(uniform(seed, "gumbel", "row_key"), F.lit(2.0**-54)))
    )
    scored_df = checkpoint(
        select_id_and_text(docs).select(
            "doc_id", _row_key().alias("row_key"), log_weight
        )
    )
    keyed_df = scored_df.withColumn("sampling_key", F.col("log_weight") + gumbel)
    if size is None:
        size = scored_df.filter(F.col("log_weight") >= least_log_weight).count()

    keys_df = checkpoint(
        keyed_df.select("sampling_key", F.monotonically_increasing_id().alias("copy"))
    )
    ranked_df = with_row_numbers(keys_df, [], [F.desc("sampling_key"), "copy"], "rank")
    cutoff_key = (
        ranked_df.filter(F.col("rank") <= size).agg(F.min("sampling_key")).first()[0]
    )
    return keyed_df.withColumn(
        "keep",
        F.lit(False) if cutoff_key is None else F.col("sampling_key") >= cutoff_key,
    )
