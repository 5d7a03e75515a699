import hashlib
import json
import os
import random
from datetime import date, datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from modelyard.session import get_shared_dir
from modelyard.sources import files
from modelyard.sources.deliveries import DeliveryDataset
from modelyard.sources.tables import create_small_dataframe
from tests.support import get_file_mtimes, collect_records, settings, count_parquet_rows

ID_AMOUNT_SCHEMA = "id bigint, amount bigint"


def inject_failure(df, bad_id):
    """Return the same rows, but raise an error mid-job when the row with `bad_id` is evaluated."""
    amount = F.when(F.col("id") == bad_id, F.raise_error(F.lit("task lost"))).otherwise(
        F.col("amount")
    )
    return df.repartition(2, "id").withColumn("amount", amount)


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_edge_case_values_round_trip(spark, tmp_path, file_format):
    # Synthetic strings designed to exercise quoting, escaping and null handling.
    rng = random.Random(0)
    tokens = [
        ",",
        '"',
        "'",
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        " ",
        "#",
        "é",
        "\U0001f695",
        "null",
        "\\N",
        "x",
    ]
    texts = [
        None,
        "",
        "text",
        "y" * 100_000,
        *("".join(rng.choices(tokens, k=n % 5)) for n in range(600)),
    ]
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123456)
    rows = [
        (text, n, n / 7, date(2024, 2, 29), timestamp, text)
        for n, text in enumerate(texts)
    ]
    schema = "first string, id int, share double, day date, moment timestamp_ntz, last string"
    df = create_small_dataframe(
        spark, [*rows, (None, -1, None, None, None, None)], schema
    )
    reloaded_df = files.write_and_reload(df, f"{tmp_path}/odd [name]", file_format)
    assert reloaded_df.dtypes == df.dtypes
    assert collect_records(reloaded_df, "id") == collect_records(df, "id")


def test_replace_partitions_overwrites_only_specified_partitions(spark, tmp_path):
    path = f"{tmp_path}/table"
    schema = "part string, value int"
    files.replace_partitions(
        create_small_dataframe(spark, [("01", 1), ("02", 2), ("03", 3)], schema),
        path,
        "part",
    )
    files.replace_partitions(
        create_small_dataframe(spark, [("02", 20)], schema),
        path,
        "part",
        covering=["02", "03"],
    )
    assert sorted(files.read_dataset(spark, path, schema).collect()) == [
        ("01", 1),
        ("02", 20),
    ]


def test_writes_do_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    df = create_small_dataframe(spark, [(1, 1)], ID_AMOUNT_SCHEMA)
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            files.write_dataset(df, str(path))
        with pytest.raises(FileExistsError):
            files.save_model(spark, PipelineModel([]), str(path))
    with pytest.raises(ValueError, match="covered value"):
        files.replace_partitions(df, f"{tmp_path}/table", "id", covering=["x/../.."])
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_failed_write_leaves_partitions_unchanged(spark, tmp_path):
    path = f"{tmp_path}/table"
    files.replace_partitions(
        create_small_dataframe(spark, [(1, 1), (2, 2)], ID_AMOUNT_SCHEMA), path, "id"
    )
    with pytest.raises(Exception, match="task lost"):
        files.replace_partitions(
            inject_failure(
                create_small_dataframe(spark, [(1, 10), (2, 20)], ID_AMOUNT_SCHEMA), 2
            ),
            path,
            "id",
        )
    assert sorted(files.read_dataset(spark, path, ID_AMOUNT_SCHEMA).collect()) == [
        (1, 1),
        (2, 2),
    ]


def test_finds_latest_file_by_mtime_and_computes_checksums(spark, tmp_path):
    for name, age in {
        "a.parquet": 300,
        "b.parquet": 100,
        "c.parquet": 200,
        "d.txt": 0,
    }.items():
        (tmp_path / name).write_text(name)
        os.utime(tmp_path / name, (1e9 - age, 1e9 - age))
    assert files.find_latest_file(spark, str(tmp_path)).endswith("b.parquet")
    assert files.find_latest_file(spark, str(tmp_path), "*.csv") is None
    [checksum_row] = files.file_checksums(spark, str(tmp_path), "*.txt").collect()
    assert checksum_row.sha256 == hashlib.sha256(b"d.txt").hexdigest()


def test_model_metadata_supports_multiline_json_and_numeric_version(spark, tmp_path):
    (tmp_path / "metadata.json").write_text(
        json.dumps({"model_name": "eta", "version": 3, "x": []}, indent=2)
    )
    metadata = files.read_model_metadata(spark, f"{tmp_path}/*.json").first()
    assert (metadata.model_name, metadata.version, metadata.run_id) == (
        "eta",
        "3",
        None,
    )


def test_delivery_write_is_atomic_and_idempotent(spark, tmp_path):
    dataset = DeliveryDataset(spark, str(tmp_path), ID_AMOUNT_SCHEMA)
    df = create_small_dataframe(spark, [(1, 10), (2, 20)], ID_AMOUNT_SCHEMA)
    with pytest.raises(Exception, match="task lost"):
        dataset.write(inject_failure(df, 2), "monday")
    assert not dataset.has("monday") and dataset.read().count() == 0
    dataset.write(df, "monday")
    dataset.write(df, "monday")
    assert (
        sorted(dataset.read().collect())
        == sorted(dataset.read("monday").collect())
        == [(1, 10), (2, 20)]
    )
    dataset.write(df.limit(0), "monday")
    assert dataset.read().count() == 0


def test_uncommitted_staging_files_are_ignored(spark, tmp_path):
    dataset = DeliveryDataset(spark, str(tmp_path), ID_AMOUNT_SCHEMA)
    dataset.upsert(create_small_dataframe(spark, [(1, 10)], ID_AMOUNT_SCHEMA), ["id"])
    create_small_dataframe(spark, [(1, 99)], ID_AMOUNT_SCHEMA).write.parquet(
        f"{tmp_path}/.spark-staging-1/delivery=1"
    )
    assert dataset.latest(["id"]).collect() == [(1, 10)]
    dataset.upsert(create_small_dataframe(spark, [(1, 11)], ID_AMOUNT_SCHEMA), ["id"])
    assert dataset.latest(["id"]).collect() == [(1, 11)]


def test_upsert_writes_only_new_and_changed_rows(spark, tmp_path):
    dataset = DeliveryDataset(spark, str(tmp_path), ID_AMOUNT_SCHEMA)
    dataset.upsert(
        create_small_dataframe(
            spark, [(1, 1), (2, None), (None, 11)], ID_AMOUNT_SCHEMA
        ),
        ["id"],
    )
    dataset.upsert(
        create_small_dataframe(spark, [(1, 6), (2, None), (3, 5)], ID_AMOUNT_SCHEMA),
        ["id"],
    )
    assert count_parquet_rows(tmp_path) == 5
    mtimes_before = get_file_mtimes(tmp_path)
    dataset.upsert(
        create_small_dataframe(spark, [(1, 6), (None, 11)], ID_AMOUNT_SCHEMA), ["id"]
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
    dataset.upsert(create_small_dataframe(spark, [(1, 1)], ID_AMOUNT_SCHEMA), ["id"])
    assert dict(dataset.latest(["id"]).collect()) == {1: 1, 2: None, 3: 5, None: 11}


def test_deliveries_are_plain_parquet_and_ordered_numerically(spark, tmp_path):
    dataset = DeliveryDataset(spark, str(tmp_path), ID_AMOUNT_SCHEMA)
    for delivery_number in (10, 9):
        dataset.write(
            create_small_dataframe(spark, [(1, delivery_number)], ID_AMOUNT_SCHEMA),
            delivery_number,
        )
    assert dataset.latest(["id"]).collect() == [(1, 10)] and dataset.next_number() == 11
    assert sorted(pq.read_table(tmp_path)["delivery"].to_pylist()) == [9, 10]


def test_delivery_name_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="only letters"):
        DeliveryDataset(spark, str(tmp_path), ID_AMOUNT_SCHEMA).write(
            create_small_dataframe(spark, [], ID_AMOUNT_SCHEMA), "../other"
        )


def test_shared_dir_uses_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": f"{tmp_path}/"}):
            assert get_shared_dir(spark) == str(tmp_path)


def test_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
