"""Tests for loading monthly files with differing schemas into one table, with validation on write."""

import shutil
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from modelyard.operators.conform import conform, refusals_as_errors
from modelyard.plans import trips
from modelyard.plans.trips import raw_files
from modelyard.plans.trips.raw_files import LOAD_REPORT_SCHEMA
from modelyard.sources.files import read_dataset
from modelyard.sources.monthly import build_month_paths, list_available_months
from modelyard.sources.tables import create_small_dataframe
from tests.odd_tables import DST_TRANSITION
from tests.support import (
    get_file_mtimes,
    collect_records,
    settings,
    stopped_at,
    count_parquet_rows,
)

PATH_TEMPLATE = "{year}/green_{month:02d}"


def write_raw_file(base_dir, path, **columns):
    (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), base_dir / path)


@pytest.fixture
def load(spark, tmp_path):
    return lambda *months: trips.trip_raw_files_load(
        spark, str(tmp_path), f"{tmp_path}/out", PATH_TEMPLATE, months
    )


def test_reload_overwrites_only_requested_months_and_none_on_failure(tmp_path, load):
    for month in (1, 2, 3):
        write_raw_file(tmp_path, f"2025/green_0{month}", passenger_count=[month, month])
    load((2025, 1), (2025, 2), (2025, 3))
    mtimes_before = get_file_mtimes(tmp_path / "out")
    write_raw_file(tmp_path, "2025/green_02", passenger_count=[20])
    write_raw_file(tmp_path, "2025/green_03", passenger_count=[1.0, 1.5])
    with pytest.raises(
        ValueError, match="^Month 2025-03, column passenger_count: int can't hold 1.5$"
    ):
        load((2025, 2), (2025, 3))
    with pytest.raises(FileNotFoundError, match="month 2025-04 .*, 2026-01 "):
        load((2025, 2), (2025, 4), (2026, 1))
    assert get_file_mtimes(tmp_path / "out") == mtimes_before

    write_raw_file(tmp_path, "2025/green_03", passenger_count=pa.array([], pa.int64()))
    assert sorted(
        row.passenger_count for row in load((2025, 2), (2025, 3)).collect()
    ) == [1, 1, 20]
    assert (
        get_file_mtimes(tmp_path / "out/trips.parquet/file_month=2025-01").items()
        <= mtimes_before.items()
    )


def test_load_resolves_column_aliases_and_prefers_canonical_name(spark, tmp_path, load):
    zone_columns = {"pulocationid": [7], "DOLocationID": [8], "DO_location_id": [9]}
    time_columns = {
        "tpep_pickup_datetime": [datetime(2000, 1, 1)],
        "lpep_pickup_datetime": [DST_TRANSITION],
    }
    write_raw_file(
        tmp_path, "2025/green_01", RatecodeID=[1.0], **zone_columns, **time_columns
    )
    [row] = (
        load((2025, 1))
        .select("pu_location_id", "do_location_id", "rate_code", "pickup_datetime")
        .collect()
    )
    assert row == (7, 9, 1, DST_TRANSITION)
    report = read_dataset(
        spark, f"{tmp_path}/out/trip_load_reports", LOAD_REPORT_SCHEMA, "json"
    ).first()
    assert (
        report.extra == ["DOLocationID", "tpep_pickup_datetime"]
        and "pu_location_id" not in report.absent
    )


@pytest.mark.parametrize(
    ("template", "names"),
    [
        (
            PATH_TEMPLATE,
            [
                "2024/green_12",
                "x/green_04",
                *(f"2025/green_{suffix}" for suffix in ("01", "2", "13", "03.tmp")),
            ],
        ),
        ("{year}{month}", ["202412", "20251", "202502", "20250"]),
        (
            "[{year}]/t.{year}-{month}/",
            [
                "[2024]/t.2024-12/a",
                "[2025]/t.2025-1/a",
                "[2025]/t.2024-3",
                "2/t.2025-4",
            ],
        ),
    ],
)
def test_available_months_include_only_paths_matching_template(
    spark, tmp_path, template, names
):
    assert list_available_months(spark, f"{tmp_path}/{{raw}}", template) == []
    for name in names:
        write_raw_file(tmp_path / "{raw}", name, rate_code=[1])
    assert list_available_months(spark, f"{tmp_path}/{{raw}}", template) == [
        (2024, 12),
        (2025, 1),
    ]


@pytest.fixture
def sync(spark, tmp_path):
    def run_sync():
        report = trips.trip_raw_files_sync(
            spark, str(tmp_path), f"{tmp_path}/out", PATH_TEMPLATE
        )
        return [
            (row.file_month[5:], row.status, row.row_count, row.problem)
            for row in report.collect()
        ]

    return run_sync


def test_sync_loads_only_new_and_changed_months(spark, tmp_path, sync):
    assert sync() == []
    for month in (1, 2, 3):
        write_raw_file(tmp_path, f"2025/green_0{month}", passenger_count=[month, month])
    assert sync() == [(month, "new", 2, None) for month in ("01", "02", "03")]
    mtimes_before = get_file_mtimes(tmp_path / "out")
    assert [row[1] for row in sync()] == ["unchanged"] * 3 and get_file_mtimes(
        tmp_path / "out"
    ) == mtimes_before

    write_raw_file(tmp_path, "2025/green_02", passenger_count=[20])
    (tmp_path / "2025/green_03").unlink()
    write_raw_file(tmp_path, "2025/green_04/a.parquet", passenger_count=[4])
    (tmp_path / "2025/green_05").mkdir()
    assert [row[1:3] for row in sync()] == [
        ("unchanged", 2),
        ("changed", 1),
        ("withdrawn", 2),
        ("new", 1),
    ]
    assert (
        get_file_mtimes(tmp_path / "out/trips.parquet/file_month=2025-01").items()
        <= mtimes_before.items()
    )
    assert sorted(
        pq.read_table(tmp_path / "out/trips.parquet")["passenger_count"].to_pylist()
    ) == [1, 1, 3, 3, 4, 20]


def test_invalid_month_keeps_existing_rows_and_does_not_block_other_months(
    tmp_path, sync
):
    write_raw_file(tmp_path, "2025/green_01", passenger_count=[1, 1])
    sync()
    write_raw_file(tmp_path, "2025/green_01", passenger_count=[1.5])
    write_raw_file(tmp_path, "2025/green_02", passenger_count=[2])
    # Intentionally not a valid Parquet file.
    (tmp_path / "2025/green_03").write_text("corrupted")
    assert sync() == [
        (
            "01",
            "refused",
            2,
            "Month 2025-01, column passenger_count: int can't hold 1.5",
        ),
        ("02", "new", 1, None),
        (
            "03",
            "refused",
            None,
            f"{tmp_path}/2025/green_03 holds no readable Parquet data.",
        ),
    ]
    assert count_parquet_rows(tmp_path / "out/trips.parquet") == 3
    for month in (1, 3):
        write_raw_file(tmp_path, f"2025/green_0{month}", passenger_count=[month])
    assert sync() == [
        ("01", "changed", 1, None),
        ("02", "unchanged", 1, None),
        ("03", "new", 1, None),
    ]


def test_sync_reloads_month_after_interruption_or_missing_partition(tmp_path, sync):
    write_raw_file(tmp_path, "2025/green_01", passenger_count=[1, 1])
    with stopped_at(raw_files, "replace_partitions", call=3):
        sync()
    assert (
        sync() == [("01", "new", 2, None)]
        and count_parquet_rows(tmp_path / "out/trips.parquet") == 2
    )
    shutil.rmtree(tmp_path / "out/trips.parquet/file_month=2025-01")
    assert (
        sync() == [("01", "new", 2, None)]
        and count_parquet_rows(tmp_path / "out/trips.parquet") == 2
    )


def write_invalid_raw_files(base_dir):
    """Write three months of files. The second month has two schemas and four values that can't be cast losslessly."""
    write_raw_file(
        base_dir, "2025/green_01", passenger_count=[1, None], trip_type=[1.0, 2.0]
    )
    write_raw_file(
        base_dir,
        "2025/green_02/a.parquet",
        passenger_count=[2.0, 2.5, 2.5],
        RatecodeID=[1, 2**31, 3],
    )
    write_raw_file(
        base_dir, "2025/green_02/b.parquet", passenger_count=["4", "x" * 300, None]
    )
    write_raw_file(base_dir, "2025/green_04", passenger_count=pa.array([], pa.int32()))


def test_invalid_rows_are_quarantined_until_month_is_corrected(
    spark, tmp_path, load, caplog
):
    def load_with_quarantine(*months):
        return trips.trip_raw_files_load(
            spark,
            str(tmp_path),
            f"{tmp_path}/out",
            PATH_TEMPLATE,
            months,
            set_aside=True,
        )

    def read_quarantined_rows():
        rows = raw_files.unfit_trips(spark, f"{tmp_path}/out").collect()
        return sorted(
            (sorted(row.unfit_values.items()), row.file_month, row.rate_code)
            for row in rows
        )

    write_invalid_raw_files(tmp_path)
    write_raw_file(tmp_path, "2025/green_05", passenger_count=[0.5])
    loaded_df = load_with_quarantine((2025, 1), (2025, 2), (2025, 4), (2025, 5))
    assert [
        row["passenger_count"] for row in collect_records(loaded_df, "passenger_count")
    ] == [None, None, 1, 2, 4]
    assert read_quarantined_rows() == [
        ([("passenger_count", "0.5")], "2025-05", None),
        ([("passenger_count", "2.5")], "2025-02", 3),
        ([("passenger_count", "2.5"), ("rate_code", str(2**31))], "2025-02", None),
        ([("passenger_count", "x" * 300)], "2025-02", None),
    ]
    reports = collect_records(
        read_dataset(
            spark, f"{tmp_path}/out/trip_load_reports", LOAD_REPORT_SCHEMA, "json"
        ),
        "file_month",
    )
    assert [(report["row_count"], report["unfit_rows"]) for report in reports] == [
        (2, 0),
        (3, 3),
        (0, 0),
        (0, 1),
    ]
    assert "Month 2025-02 has 3 rows whose values don't fit" in caplog.text

    for name in "ab":
        write_raw_file(
            tmp_path, f"2025/green_02/{name}.parquet", passenger_count=[2, 2, 3]
        )
    assert load((2025, 2)).count() == 8 and [
        month for _, month, _ in read_quarantined_rows()
    ] == ["2025-05"]


def test_sync_with_quarantine_loads_valid_rows_of_rejected_month(spark, tmp_path, sync):
    write_raw_file(tmp_path, "2025/green_01", passenger_count=[1, 1.5])
    assert [row[1] for row in sync()] == ["refused"]
    [month_report] = trips.trip_raw_files_sync(
        spark, str(tmp_path), f"{tmp_path}/out", PATH_TEMPLATE, set_aside=True
    ).collect()
    assert (
        month_report.status,
        month_report.row_count,
        count_parquet_rows(tmp_path / "out/unfit_trips"),
    ) == ("new", 1, 1)


def test_audit_counts_invalid_values_and_tracks_schema_drift_across_unreadable_month(
    spark, tmp_path
):
    assert (
        trips.trip_raw_files_audit(spark, str(tmp_path), PATH_TEMPLATE).collect() == []
    )
    write_invalid_raw_files(tmp_path)
    # Intentionally not a valid Parquet file.
    (tmp_path / "2025/green_03").write_text("corrupted")
    mtimes_before = get_file_mtimes(tmp_path)
    rows = collect_records(
        trips.trip_raw_files_audit(spark, str(tmp_path), PATH_TEMPLATE),
        "file_month",
        "column_name",
    )
    assert len(rows) == 3 * 13 + 1 and get_file_mtimes(tmp_path) == mtimes_before
    assert [
        tuple(row.values())[:-1] for row in rows if row["stored_types"] or row["change"]
    ] == [
        ("2025-01", "passenger_count", ["bigint"], 2, 1, 0, None, None),
        ("2025-01", "trip_type", ["double"], 2, 0, 0, None, None),
        ("2025-02", "passenger_count", ["double", "string"], 6, 1, 3, "2.5", "retyped"),
        ("2025-02", "rate_code", ["bigint"], 6, 3, 1, str(2**31), "added"),
        ("2025-02", "trip_type", [], 6, 6, 0, None, "dropped"),
        ("2025-04", "passenger_count", ["int"], 0, 0, 0, None, "retyped"),
        ("2025-04", "rate_code", [], 0, 0, 0, None, "dropped"),
    ]
    assert [row["file_month"] for row in rows if row["problem"]] == ["2025-03"]
    [missing_month] = trips.trip_raw_files_audit(
        spark, str(tmp_path), PATH_TEMPLATE, [(2026, 1)]
    ).collect()
    assert missing_month.problem.startswith("There is no data for month 2026-01")


def conform_value(spark, value, source_type, target_type):
    df = create_small_dataframe(spark, [[value]], f"V {source_type}")
    with refusals_as_errors():
        return conform(df, StructType.fromDDL(f"v {target_type}"), "Here").first().v


@pytest.mark.parametrize(
    ("value", "source", "target", "expected"),
    [
        (-(2.0**31), "double", "int", -(2**31)),
        (2**53, "bigint", "double", 2.0**53),
        (Decimal("12.30"), "decimal(6, 2)", "double", 12.3),
        ("2.50", "string", "double", 2.5),
        (1, "int", "string", "1"),
        (date(2025, 3, 9), "date", "timestamp_ntz", datetime(2025, 3, 9)),
        (None, "array<int>", "int", None),
    ],
)
def test_conform_applies_lossless_casts(spark, value, source, target, expected):
    assert conform_value(spark, value, source, target) == expected


@pytest.mark.parametrize(
    ("value", "source", "target"),
    [
        (2**31, "bigint", "int"),
        (float("nan"), "double", "int"),
        (2**53 + 1, "bigint", "double"),
        (2**63 - 1, "bigint", "double"),
        (2.0**63, "double", "bigint"),
        ("two", "string", "int"),
        (True, "boolean", "int"),
        (1741483800, "bigint", "timestamp_ntz"),
        ([1], "array<int>", "string"),
    ],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conform_rejects_lossy_or_incompatible_casts(
    spark, value, source, target, ansi
):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(ValueError, match=f"Here, column v: {target}"):
            conform_value(spark, value, source, target)


@pytest.mark.parametrize(
    "template",
    ["trips.parquet", "{year}", "{year}-{month}-{day}", "{}-{}", "{year}-{month"],
)
def test_path_template_requires_exactly_year_and_month_fields(template):
    with pytest.raises(ValueError, match="template has the fields"):
        build_month_paths(template, [(2025, 1)])
