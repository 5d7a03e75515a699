"""Tests that shards match a recursive bucket-splitting reference and stay within the size limit."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from modelyard.llm import sharding
from modelyard.llm.sharding import assign_shards, write_shards
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_records

TEXTS = [*EDGE_CASE_TEXTS, *(generate_text(seed % 60, seed) for seed in range(300))]
LIMIT = 2000


def reference_shard_split(rows, prefix=""):
    if sum(row["bytes"] for row in rows) <= LIMIT or len(rows) == 1:
        return {row["doc_id"]: prefix for row in rows}
    halves = [
        reference_shard_split(
            [row for row in rows if row["bits"][len(prefix)] == bit], prefix + bit
        )
        for bit in "01"
    ]
    return halves[0] | halves[1]


def get_shard_prefixes(docs):
    return {
        row["doc_id"]: row["hash_prefix"]
        for row in collect_records(assign_shards(docs, LIMIT))
    }


@pytest.mark.parametrize("large", [False, True])
def test_splits_only_oversized_buckets(spark, request, monkeypatch, large):
    if large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(sharding, "_BITS_PER_PASS", 4)
    docs = create_documents_df(spark, TEXTS)
    hash_bits = F.lpad(F.bin(F.xxhash64("doc_id", "text")), 64, "0")
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    assert get_shard_prefixes(docs) == reference_shard_split(
        collect_records(
            docs.select("doc_id", hash_bits.alias("bits"), text_bytes.alias("bytes"))
        )
    )


def test_adding_documents_reshards_only_overflowing_shards(spark):
    before = get_shard_prefixes(create_documents_df(spark, TEXTS[:-10]))
    after = get_shard_prefixes(create_documents_df(spark, TEXTS))
    new_doc_prefixes = [after[doc_id] for doc_id in after.keys() - before.keys()]
    for doc_id, prefix in before.items():
        assert after[doc_id].startswith(prefix)
        assert after[doc_id] == prefix or any(
            new_prefix.startswith(prefix) for new_prefix in new_doc_prefixes
        )


def test_duplicate_rows_and_null_ids_are_written_within_size_limit(spark, tmp_path):
    rows = [(7, "x" * 300)] * 40 + [(None, text) for text in TEXTS[:40]]
    docs = with_clashing_columns(
        create_documents_df(spark, rows), "shard", "page", "address", "slot"
    )
    assert (
        "Python"
        not in assign_shards(docs, LIMIT)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    written_rows = collect_records(write_shards(docs, str(tmp_path / "shards"), LIMIT))
    assert Counter((row["doc_id"], row["text"]) for row in written_rows) == Counter(
        rows
    )
    assert {row["page"] for row in written_rows} == {"mine"}
    for shard, count in Counter(row["shard"] for row in written_rows).items():
        assert (
            count == 1
            or sum(row["n_bytes"] for row in written_rows if row["shard"] == shard)
            <= LIMIT
        )
        assert (
            len(list((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))) == 1
        )
