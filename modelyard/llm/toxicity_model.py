"""Feature extraction, training and batch scoring for the toxicity model.

Each word is represented by its own embedding concatenated with the summed embeddings of its character n-grams,
so unseen spellings are still recognised. Texts are scored in overlapping windows, and a text's score is the
maximum over its windows. Labels are document-level, so each document trains through its highest-scoring window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from modelyard.functions.sampling import DEFAULT_SEED
from modelyard.llm import gru, ragged
from modelyard.llm.characters import TokenizedWords, split_words

# Measured in UTF-8 bytes, including the word boundary markers.
NGRAM_SIZES = (3, 4, 5, 6, 7, 8)

_WINDOWS_PER_PASS = 256
_WORDS_PER_PASS = 100_000
_MIN_HASH_FACTORS = ragged.splitmix64(np.arange(8)) | 1


@dataclass(frozen=True)
class ToxicityModelConfig:
    """Model dimensions and training hyperparameters. ``window`` and ``stride`` are measured in words."""

    window: int = 128
    stride: int = 96
    embedding: int = 4
    hidden: int = 8
    frequent_features: int = 100
    telling_features: int = 5000
    rounds: int = 3
    steps_per_round: int = 100
    windows_per_step: int = 64
    learning_rate: float = 0.03
    embedding_rate: float = 0.003
    dropout: float = 0.2
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "Windows must overlap or touch, so that every word is read."
            )


class _Features(NamedTuple):
    """Sparse mapping of each embedding ``row`` to an input ``slot``, weighted by ``share``.

    The slot is twice the word index, plus one for character n-gram features.
    """

    slot: np.ndarray
    row: np.ndarray
    share: np.ndarray


class _Windows(NamedTuple):
    """The start and stop word positions of each window, and the ``offsets`` of each text's windows."""

    start: np.ndarray
    stop: np.ndarray
    offsets: np.ndarray

    def worst(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the highest-valued window in each text that has words."""
        return np.lexsort((values, ragged.segment_ids(self.offsets)))[
            self.offsets[1:][np.diff(self.offsets) > 0] - 1
        ]


class ToxicityModel:
    """A fitted network and its vocabulary. The settings bound the model size."""

    def __init__(
        self, texts: pa.Array, labels: np.ndarray, settings: ToxicityModelConfig
    ):
        """Train on texts with binary labels. With only one class, always predict it; with no data, predict 0.

        Every text that has words is used. Content shared by near-duplicates with the same label is down-weighted
        so that it counts about once.
        """
        self.settings = settings
        words = split_words(texts)
        words, labels = (
            words._replace(offsets=np.unique(words.offsets)),
            labels[np.diff(words.offsets) > 0],
        )
        self._constant = float(labels.any()) if len(set(labels)) < 2 else None
        if self._constant is None:
            occurrence_weights = _compute_occurrence_weights(words, labels)
            self._vocabularies, feature_scores = _fit_vocabularies(
                words, labels, occurrence_weights, settings
            )
            self._train(words, labels, occurrence_weights, feature_scores)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum toxicity probability over each text's windows. Texts without words score 0."""
        words = split_words(texts)
        scores = (np.diff(words.offsets) > 0).astype(float)
        if self._constant is not None:
            return scores * self._constant
        windows = self._windows(words)
        logits = self._window_odds(words, self._features(words.distinct), windows)
        scores[scores > 0] = gru.sigmoid(logits[windows.worst(logits)].astype(float))
        return scores

    def _windows(self, words: TokenizedWords) -> _Windows:
        size = self.settings.window
        stride = self.settings.stride
        lengths = np.diff(words.offsets)
        last_start = np.maximum(lengths - size, 0)
        counts = np.where(lengths > 0, -(-last_start // stride) + 1, 0)
        offsets = ragged.lengths_to_offsets(counts)
        text_indices = ragged.segment_ids(offsets)
        start = words.offsets[text_indices] + np.minimum(
            ragged.concat_ranges(0, counts) * stride, last_start[text_indices]
        )
        return _Windows(
            start, np.minimum(start + size, words.offsets[text_indices + 1]), offsets
        )

    def _features(self, distinct_words: pa.Array) -> _Features:
        slots, rows, row_offset = [], [], 0
        for feature_type, ((word_ids, keys), vocabulary) in enumerate(
            zip(_feature_keys(distinct_words), self._vocabularies, strict=True)
        ):
            vocab_indices = vocabulary.get_indexer(keys)
            slots.append(2 * word_ids[vocab_indices >= 0] + (feature_type > 0))
            rows.append(row_offset + vocab_indices[vocab_indices >= 0])
            row_offset += len(vocabulary)
        slot = np.concatenate(slots)
        row = np.concatenate(rows)
        order = np.argsort(slot, kind="stable")
        return _Features(
            slot[order], row[order], np.bincount(slot)[slot[order]] ** -0.5
        )

    def _vectors(self, features: _Features, num_words: int) -> np.ndarray:
        """Return one input vector per word as a column, plus a final zero column for padding."""
        slot_vectors = _scatter_add_rows(
            self._weights["embedding"],
            features.row,
            features.share,
            features.slot,
            2 * num_words + 2,
        )
        return np.ascontiguousarray(slot_vectors.reshape(num_words + 1, -1).T)

    def _words_in(
        self, words: TokenizedWords, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        """Return the word id at each position of each window, padded with -1."""
        positions = start + np.arange(self.settings.window)[:, None]
        return np.where(positions < stop, words.index.take(positions, mode="clip"), -1)

    def _window_odds(
        self, words: TokenizedWords, features: _Features, windows: _Windows
    ) -> np.ndarray:
        vectors = self._vectors(features, len(words.distinct))
        logits = np.empty(len(windows.start), np.float32)
        for batch_start in range(0, len(logits), _WINDOWS_PER_PASS):
            batch_slice = slice(batch_start, batch_start + _WINDOWS_PER_PASS)
            word_ids = self._words_in(
                words, windows.start[batch_slice], windows.stop[batch_slice]
            )
            logits[batch_slice] = gru.compute_logits(
                self._weights,
                vectors.take(word_ids, axis=1).swapaxes(0, 1),
                word_ids >= 0,
            )
        return logits

    def _train(
        self,
        words: TokenizedWords,
        labels: np.ndarray,
        occurrence_weights: np.ndarray,
        feature_scores: np.ndarray,
    ) -> None:
        settings = self.settings
        rng = np.random.default_rng(self.settings.seed)
        self._weights = gru.init_weights(2 * settings.embedding, settings.hidden, rng)
        # Initialise from log-count ratios so a few hundred steps suffice, even with few labels (Wang and Manning, 2012).
        self._weights["embedding"] = 0.01 * rng.standard_normal(
            (len(feature_scores), settings.embedding), np.float32
        )
        self._weights["embedding"][:, 0] = feature_scores
        optimiser = gru.Adam(self._weights)
        learning_rates = dict.fromkeys(self._weights, settings.learning_rate) | {
            "embedding": settings.embedding_rate
        }

        features = self._features(words.distinct)
        windows = self._windows(words)
        word_scores = np.bincount(
            features.slot // 2,
            feature_scores[features.row] * features.share,
            len(words.distinct),
        )
        spans = list(map(slice, windows.start, windows.stop))
        sampling_weights = np.array(
            [occurrence_weights[span].mean() for span in spans], float
        )
        initial_scores = np.array(
            [word_scores[words.index[span]].sum() for span in spans]
        )
        clean_windows = np.flatnonzero(labels[ragged.segment_ids(windows.offsets)] == 0)
        half_batch = settings.windows_per_step // 2
        for round_index in range(settings.rounds):
            top_windows = windows.worst(
                self._window_odds(words, features, windows)
                if round_index
                else initial_scores
            )
            pools = (
                (top_windows[labels == 1], half_batch),
                (top_windows[labels == 0], half_batch - half_batch // 4),
                (clean_windows, half_batch // 4),
            )
            for step in range(settings.steps_per_round):
                samples = (
                    rng.choice(
                        pool,
                        size,
                        p=sampling_weights[pool] / sampling_weights[pool].sum(),
                    )
                    for pool, size in pools
                )
                batch = np.concatenate(list(samples))
                word_ids = self._words_in(
                    words, windows.start[batch], windows.stop[batch]
                )
                remaining_fraction = (
                    1
                    - (round_index + step / settings.steps_per_round) / settings.rounds
                )
                gradients = self._gradients(
                    word_ids, np.arange(2 * half_batch) < half_batch, features, rng
                )
                optimiser.step(
                    gradients,
                    {
                        name: rate * min(1, 2 * remaining_fraction)
                        for name, rate in learning_rates.items()
                    },
                )

    def _gradients(
        self,
        word_ids: np.ndarray,
        labels: np.ndarray,
        features: _Features,
        rng: np.random.Generator,
    ) -> gru.Weights:
        unique_ids, inverse = np.unique(word_ids, return_inverse=True)
        starts, stops = np.searchsorted(
            features.slot, [2 * unique_ids, 2 * unique_ids + 2]
        )
        feature_indices = ragged.concat_ranges(starts, stops - starts)
        slot = (
            np.repeat(2 * np.arange(len(unique_ids)), stops - starts)
            + features.slot[feature_indices] % 2
        )
        keep_mask = rng.random(len(feature_indices)) >= self.settings.dropout
        batch_features = _Features(
            slot[keep_mask],
            features.row[feature_indices[keep_mask]],
            np.bincount(slot[keep_mask])[slot[keep_mask]] ** -0.5,
        )

        inputs = (
            self._vectors(batch_features, len(unique_ids))
            .take(inverse, axis=1)
            .swapaxes(0, 1)
        )
        _, gradients, d_inputs = gru.compute_loss_and_gradients(
            self._weights, inputs, word_ids >= 0, labels
        )
        d_words = np.stack(
            [
                np.bincount(inverse.ravel(), values.ravel())
                for values in d_inputs.swapaxes(0, 1)
            ],
            axis=1,
        )
        d_slots = d_words.reshape(2 * len(unique_ids), -1)
        gradients["embedding"] = _scatter_add_rows(
            d_slots,
            batch_features.slot,
            batch_features.share,
            batch_features.row,
            len(self._weights["embedding"]),
        )
        return gradients


def _scatter_add_rows(
    table: np.ndarray,
    source_rows: np.ndarray,
    weights: np.ndarray,
    target_rows: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Add ``weights[i] * table[source_rows[i]]`` to row ``target_rows[i]`` of a new table."""
    return np.stack(
        [
            np.bincount(target_rows, column[source_rows] * weights, num_rows)
            for column in table.T
        ],
        axis=1,
        dtype=np.float32,
    )


def _feature_keys(distinct_words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield arrays of word ids and feature keys, first for whole words and then for each n-gram size."""
    yield np.arange(len(distinct_words)), ragged.hashes(distinct_words)
    prefix, suffix, separator = (
        pa.scalar(marker, distinct_words.type) for marker in ("<", ">", "")
    )
    data, offsets = ragged.unpack(
        pc.binary_join_element_wise(prefix, distinct_words, suffix, separator)
    )
    byte_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    lengths = np.diff(offsets)
    is_valid_start = np.ones(len(data), bool)
    for size in range(2, max(NGRAM_SIZES) + 1):
        is_valid_start[offsets[1:] - np.minimum(lengths, size - 1)] = False
        if size in NGRAM_SIZES:
            keys = byte_windows[is_valid_start]
            keys &= 256**size - 1
            keys *= 0x9E3779B97F4A7C15
            yield np.repeat(
                np.arange(len(lengths), dtype=np.int32),
                np.maximum(lengths - size + 1, 0),
            ), keys


def _fit_vocabularies(
    words: TokenizedWords,
    labels: np.ndarray,
    occurrence_weights: np.ndarray,
    settings: ToxicityModelConfig,
) -> tuple[list[pd.Index], np.ndarray]:
    """For each feature type, select the most frequent features and those significantly associated with toxicity.

    Rarer features would let the network memorise the training documents. Also return each feature's score: a
    smoothed log-ratio of its rates in toxic and clean documents, or 0 if it is frequent but not significant.
    """
    counts = np.zeros((2, len(words.distinct)))
    for label, start, stop in zip(
        labels, words.offsets[:-1], words.offsets[1:], strict=True
    ):
        by_weight_desc = start + np.argsort(
            -occurrence_weights[start:stop], kind="stable"
        )
        unique_ids, first_indices = np.unique(
            words.index[by_weight_desc], return_index=True
        )
        counts[label, unique_ids] += occurrence_weights[by_weight_desc[first_indices]]
    toxic_fraction = counts[1].sum() / counts.sum()
    vocabularies, feature_scores = [], []
    for word_ids, feature_keys in _feature_keys(words.distinct):
        keys, clean, toxic = _count_recurring_features(word_ids, feature_keys, counts)
        total = clean + toxic
        outcomes = (toxic, total * toxic_fraction), (
            clean,
            total * (1 - toxic_fraction),
        )
        log_likelihood_ratio = sum(
            observed * np.log(np.maximum(observed, 1e-9) / expected)
            for observed, expected in outcomes
        )
        log_count_ratio = np.log(
            (toxic / toxic_fraction + 2) / (clean / (1 - toxic_fraction) + 2)
        )
        # Correct for multiple testing: about one in n features exceeds a log-likelihood ratio of log(n) by chance.
        log_likelihood_ratio[
            (log_count_ratio < 1)
            | (log_likelihood_ratio < np.log1p(np.sum(total >= 5)))
        ] = 0
        significant = np.argsort(-log_likelihood_ratio, kind="stable")[
            : min(settings.telling_features, np.count_nonzero(log_likelihood_ratio))
        ]
        selected = np.union1d(
            significant, np.argsort(-total, kind="stable")[: settings.frequent_features]
        )
        vocabularies.append(pd.Index(keys[selected]))
        feature_scores.append(
            np.where(
                log_likelihood_ratio[selected] > 0, log_count_ratio[selected] / 4, 0
            )
        )
    return vocabularies, np.concatenate(feature_scores)


def _count_recurring_features(
    word_ids: np.ndarray, feature_keys: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Return the keys that occur more than once and their counts per label, using 16 partitions to save memory."""
    results = []
    partition_ids = feature_keys.view(np.uint8)[7::8] >> 4
    for mask in (partition_ids == partition for partition in range(16)):
        codes, keys = pd.factorize(feature_keys[mask])
        clean, toxic = (
            np.bincount(codes, word_counts[word_ids[mask]], len(keys))
            for word_counts in counts
        )
        results.append([values[clean + toxic > 1] for values in (keys, clean, toxic)])
    return [np.concatenate(values) for values in zip(*results, strict=True)]


def _compute_occurrence_weights(
    words: TokenizedWords, labels: np.ndarray
) -> np.ndarray:
    """Weight each word occurrence by 1, or by 1/n if n near-duplicates with the same label share it in the same context.

    Without this, every word of a heavily duplicated document would appear predictive. Content unique to one
    near-duplicate keeps its full weight, as does a phrase that recurs across otherwise dissimilar documents.
    """
    weights = np.ones(len(words.index), np.float32)
    lengths = np.diff(words.offsets)
    for label in (0, 1):
        label_mask, offsets = np.repeat(
            labels == label, lengths
        ), ragged.lengths_to_offsets(lengths[labels == label])
        contexts = _hash_contexts(words.index[label_mask], offsets)
        collision_counts = [
            _count_occurrences(np.minimum.reduceat(contexts * factor, offsets[:-1]))
            for factor in _MIN_HASH_FACTORS
        ]
        duplicate_counts = np.repeat(
            np.sort(collision_counts, axis=0)[len(collision_counts) // 2],
            np.diff(offsets),
        )
        duplicate_counts[duplicate_counts > 1] = np.minimum(
            duplicate_counts[duplicate_counts > 1],
            _count_occurrences(contexts[duplicate_counts > 1]),
        )
        weights[label_mask] = 1 / duplicate_counts
    return weights


def _hash_contexts(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each word together with the two preceding words in its text."""
    contexts = np.empty(len(word_ids), np.uint64)
    for text_slice in ragged.balanced_slices(offsets, _WORDS_PER_PASS):
        batch_offsets = offsets[text_slice.start : text_slice.stop + 1]
        word_slice = slice(batch_offsets[0], batch_offsets[-1])
        local_offsets = batch_offsets - batch_offsets[0]
        padded = np.insert(
            ragged.splitmix64(word_ids[word_slice]), np.repeat(local_offsets[:-1], 2), 0
        )
        contexts[word_slice] = ragged.ngram_hashes(
            padded, local_offsets + 2 * np.arange(len(local_offsets)), 3
        )[0]
    return contexts


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return how many times each element's value occurs in the array."""
    distinct, counts = np.unique(values, return_counts=True)
    return counts.astype(np.float32)[np.searchsorted(distinct, values)]
