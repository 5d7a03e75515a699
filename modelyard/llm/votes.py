"""Down-weight duplicates and near-duplicates so each group counts once in corpus statistics, without shuffling text.

The probability that two texts share a MinHash equals the Jaccard similarity of their shingles. A text's weight is
therefore the reciprocal of the number of texts that share its MinHash, averaged over several hashes: 1 for a unique
text and about 1/n for each of n near-duplicates. Every text is scanned, and every weight is positive.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm import ragged
from modelyard.llm.characters import split_words
from modelyard.llm.runtime import prepare_text_workers, split_batches_by_bytes
from modelyard.session import checkpoint

MIN_HASHES, SHINGLE_TOKENS = 4, 5

# A group's total weight is capped at 1 or this fraction of all texts, whichever is greater. Smaller groups can't skew
# a statistic, and larger ones are so few that their table (at most 16 MB) can be broadcast for any corpus.
GROUP_SHARE = 2.0**-18

# Bytes of text per batch. A batch's tokens, shingles and features are all held in memory at once.
BATCH_BYTES = 1024 * 1024


class HashedTokens(NamedTuple):
    """The ``hashes`` of the words and symbol runs in a batch of texts, with ``offsets`` delimiting each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedTokens:
        words = split_words(texts, symbols=True)
        return cls(ragged.hashes(words.distinct)[words.index], words.offsets)


class DuplicateWeights(NamedTuple):
    """The sorted MinHash ``keys`` of groups that exceed the weight cap, and their per-text weights in ``shares``."""

    keys: np.ndarray
    shares: np.ndarray

    @classmethod
    def count(cls, texts: DataFrame) -> DuplicateWeights:
        """Find duplicate groups in rows of ``text`` and ``role``, a small integer. Groups never span roles."""

        def compute_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, limit=BATCH_BYTES):
                yield pa.record_batch(
                    {
                        "key": _min_hash_keys(
                            HashedTokens.of(batch["text"]), batch["role"].to_numpy()
                        ).ravel()
                    }
                )

        prepare_text_workers(texts.sparkSession)
        group_sizes = checkpoint(
            texts.mapInArrow(compute_keys, "key long").groupBy("key").count()
        )
        max_group_weight = max(
            1.0,
            GROUP_SHARE
            * (group_sizes.agg(F.sum("count")).first()[0] or 0)
            / MIN_HASHES,
        )
        large_groups = (
            group_sizes.filter(F.col("count") > max_group_weight)
            .toArrow()
            .sort_by("key")
        )
        return cls(
            large_groups["key"].to_numpy(),
            max_group_weight / large_groups["count"].to_numpy(),
        )

    def of(self, tokens: HashedTokens, roles: np.ndarray) -> np.ndarray:
        """Return the weight of each text, in the range (0, 1]."""
        if not len(self.keys):
            return np.ones(len(roles))
        keys = _min_hash_keys(tokens, roles)
        positions = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[positions] == keys, self.shares[positions], 1.0).mean(
            axis=0
        )


def _min_hash_keys(tokens: HashedTokens, roles: np.ndarray) -> np.ndarray:
    shingles, offsets = ragged.ngram_hashes(*tokens, SHINGLE_TOKENS)
    signatures = np.zeros((MIN_HASHES, len(roles)), np.uint64)
    has_tokens = np.diff(offsets) > 0
    for hash_index, min_hashes in enumerate(signatures):
        shingles *= 0x9E3779B97F4A7C15
        min_hashes[has_tokens] = np.minimum.reduceat(shingles, offsets[:-1][has_tokens])
        min_hashes ^= ragged.splitmix64(roles * MIN_HASHES + hash_index)
    return signatures.view(np.int64)
