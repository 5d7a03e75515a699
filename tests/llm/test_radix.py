"""Tests that radix partitioning finds the same duplicate groups as a dictionary-based reference."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from modelyard.llm import radix
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)


def reference_deduplicate(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id))
        yield from (
            (doc_id, ids[-1], len(ids), rank == len(ids), len(text))
            for rank, doc_id in enumerate(ids, 1)
        )


def make_edge_case_rows():
    """Build duplicates, a skewed group with a third of the rows, and one-byte differences at or next to radix digit boundaries."""
    base = generate_text(1200, 0)[:5000]
    boundaries = [0, 63, 64, 65, 575, 576, 577, 4671, 4672, 4999]
    texts = [
        *EDGE_CASE_TEXTS,
        *(base[:n] for n in boundaries),
        *(f"{base[:n]}#{base[n + 1 :]}" for n in boundaries),
    ]
    texts += [base, "a\x00", "a\x00\x00", "x" * 63 + "é", "x" * 63 + "è", "é", "é"]
    texts += [base * 600 + suffix for suffix in "aab"]
    texts = [*texts, *texts[:-3:2], *texts[:-3:3], *[base[:700]] * 45]
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts, start=-20))
    return [
        *rows,
        *rows[-6:],
        (None, base),
        (None, "no id"),
        (None, "no id"),
        (3, "an id again"),
        (2**63 - 1, ""),
    ]


@pytest.mark.parametrize(
    "group_rows", [1, 20, 256], ids=["counted", "mixed", "in tasks"]
)
def test_duplicate_groups_match_reference_for_any_split_threshold(
    spark, monkeypatch, request, group_rows
):
    monkeypatch.setattr(radix, "GROUP_ROWS", group_rows)
    if group_rows == 20:
        request.getfixturevalue("as_if_large")
    docs = with_clashing_columns(
        create_documents_df(spark, make_edge_case_rows()),
        "rest",
        "group",
        "digit",
        "winner",
        "kept",
        "carried",
    )
    groups_df = radix.find_duplicate_groups(
        docs, carry={"size": F.length(F.coalesce("text", F.lit("")))}
    )
    assert Counter(map(tuple, groups_df.collect())) == Counter(
        reference_deduplicate(make_edge_case_rows())
    )


def test_deduplication_keeps_one_full_row_per_normalised_text(spark):
    rows = [
        (1, "Hello"),
        (2, "hello"),
        (2, "hello"),
        (3, None),
        (0, ""),
        (None, "other"),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows), "kept")
    deduplicated_df = radix.drop_exact_duplicates(docs, F.lower("text"))
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row[:3] for row in deduplicated_df.collect()) == Counter(
        (*rows[n], "mine") for n in (1, 3, 5)
    )


def test_distinct_invalid_utf8_bytes_are_not_duplicates(spark):
    docs = spark.range(3).select(
        F.col("id").alias("doc_id"), F.expr("string(if(id = 0, x'FE', x'FF')) AS text")
    )
    assert sorted(
        radix.find_duplicate_groups(docs).select("doc_id", "keep_id").collect()
    ) == [(0, 0), (1, 2), (2, 2)]


def test_large_duplicate_group_does_not_skew_partitions(spark, as_if_large):
    docs = spark.range(3000, numPartitions=4).select(
        F.col("id").alias("doc_id"), F.lit(generate_text(50, 0)).alias("text")
    )
    groups = (
        radix.find_duplicate_groups(docs)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert {row[1:3] for row in groups} == {(2999, 3000)} and max(
        Counter(row.task for row in groups).values()
    ) < 1200
