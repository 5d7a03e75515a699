import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from modelyard.operators.joins import LookupTable, join_null_safe
from modelyard.operators.ordering import (
    find_large_groups,
    with_row_numbers,
    with_running_min,
    with_running_totals,
    top_n_rows,
)
from modelyard.sources.tables import create_small_dataframe
from tests.support import collect_records, settings


@pytest.fixture(scope="module")
def rows():
    """Skewed rows: one hot key that spans partitions, a null key, and many single-row groups."""
    rng = random.Random(1)
    return [
        (rng.choice(["hot", "hot", None, f"g{n}"]), n, rng.randrange(-9, 99))
        for n in range(400)
    ]


@pytest.fixture
def frame(spark, rows):
    return create_small_dataframe(spark, rows, "team string, place int, score bigint")


def group_by_team(rows):
    return [
        [row for row in rows if row[0] == team] for team in {row[0] for row in rows}
    ]


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_running_totals_accumulate_across_partitions(as_if_large, frame, rows):
    expected = {
        row[1]: (running_total, sum(member[2] for member in team))
        for team in group_by_team(rows)
        for row, running_total in zip(
            team, itertools.accumulate(member[2] for member in team), strict=True
        )
    }
    result = with_running_totals(frame, ["team"], ["place"], "score").collect()
    assert {
        row.place: (row.score_so_far, row.score_total) for row in result
    } == expected


@pytest.mark.parametrize("listed", [None, [], ["hot"], ["hot", None, "hot", "absent"]])
def test_tied_rows_share_running_total_regardless_of_large_groups(
    spark, as_if_large, frame, rows, listed
):
    expected = [
        (
            *row,
            sum(other[1] for other in team if other[2] <= row[2]),
            sum(other[1] for other in team),
        )
        for team in group_by_team(rows)
        for row in team
    ]
    large_groups = (
        None
        if listed is None
        else create_small_dataframe(spark, [[team] for team in listed], "team string")
    )
    result = with_running_totals(
        frame, ["team"], ["score"], "place", with_ties=True, large=large_groups
    ).collect()
    assert Counter(map(tuple, result)) == Counter(expected)


def test_only_large_groups_are_split_across_partitions(spark, as_if_large, frame):
    group_sizes = frame.groupBy("team").count()
    assert find_large_groups(group_sizes, ["team"], "count").isEmpty()
    small_task_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.windowExec.buffer.in.memory.threshold": "50",
    }
    with settings(spark, small_task_conf):
        large_groups = find_large_groups(group_sizes, ["team"], "count")
        totals_df = with_running_totals(
            frame, ["team"], ["place"], "score", large=large_groups
        ).checkpoint()
    assert {row.team for row in large_groups.collect()} == {"hot", None}
    assert largest_partition_share(totals_df) < 0.2


def test_running_min_supports_descending_order(as_if_large, frame, rows):
    expected = {
        row[1]: min(other[2] for other in team if other[1] >= row[1])
        for team in group_by_team(rows)
        for row in team
    }
    result = with_running_min(
        frame, ["team"], [F.desc("place")], "score", "least"
    ).collect()
    assert {row.place: row.least for row in result} == expected


def test_global_row_numbers_are_consecutive_across_partitions(as_if_large, frame):
    with settings(frame.sparkSession, {"spark.sql.shuffle.partitions": "16"}):
        numbered_df = with_row_numbers(
            frame, [], ["place"], "number", "size"
        ).checkpoint()
    assert {(row.number - row.place, row.size) for row in numbered_df.collect()} == {
        (1, 400)
    }
    assert largest_partition_share(numbered_df) < 0.35


def test_row_numbers_handle_empty_input(as_if_large, frame):
    assert (
        with_row_numbers(
            frame.filter("place < 0"), ["team"], ["place"], "number"
        ).count()
        == 0
    )


@pytest.mark.parametrize("limit", [3, 5000])
def test_top_n_rows_per_group(as_if_large, frame, rows, limit):
    expected = {
        (row[1], rank)
        for team in group_by_team(rows)
        for rank, row in enumerate(
            sorted(team, key=lambda row: (-row[2], row[1]))[:limit], start=1
        )
    }
    result = top_n_rows(frame, [F.desc("score"), "place"], limit, ["team"]).collect()
    assert {(row.place, row.rank) for row in result} == expected


def test_null_safe_join_matches_null_keys(spark):
    left = create_small_dataframe(
        spark, [(None, 1), ("a", 2), ("b", 3)], "key string, left int"
    )
    right = create_small_dataframe(
        spark, [(None, 4), ("a", 5)], "key string, right int"
    )
    assert sorted(
        join_null_safe(left, right, ["key"]).select("left", "right").collect()
    ) == [(1, 4), (2, 5)]


def test_small_lookup_uses_broadcast_join(spark, frame):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = LookupTable(frame.groupBy("team").count()).attach(frame, ["team"])
        assert (
            "BroadcastHashJoin"
            in joined_df._jdf.queryExecution().executedPlan().toString()
        )


def test_large_lookup_distributes_skewed_key_without_dropping_rows(spark, as_if_large):
    facts_df = spark.range(4000).withColumn(
        "key", F.when(F.col("id") < 3000, -1).otherwise(F.col("id"))
    )
    lookup_df = (
        facts_df.filter("key < 3500")
        .select("key")
        .distinct()
        .withColumn("label", F.col("key") * 2)
    )
    joined_df = LookupTable(lookup_df).attach(facts_df, ["key"]).checkpoint()
    expected = {-2: 3000, None: 500, **{2 * key: 1 for key in range(3000, 3500)}}
    assert Counter(row["label"] for row in collect_records(joined_df)) == expected
    assert largest_partition_share(joined_df) < 0.4


def test_large_lookup_distributes_duplicate_rows(spark, as_if_large):
    duplicates_df = spark.range(4000, numPartitions=40).select(F.lit(1).alias("key"))
    joined_df = (
        LookupTable(duplicates_df.groupBy("key").count())
        .attach(duplicates_df, ["key"])
        .checkpoint()
    )
    assert joined_df.count() == 4000 and largest_partition_share(joined_df) < 0.5
