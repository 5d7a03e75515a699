"""Ingest monthly source files into the partitioned ``trips`` table, validating them on write."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.functions.dates import format_year_month
from modelyard.functions.trips import INPUT_VALIDATORS
from modelyard.operators.conform import INVALID_VALUES_COL, refusals_as_errors
from modelyard.operators.profiling import MAX_NULL_PCT, MIN_ROWS
from modelyard.operators.trips import filter_valid_trips, list_months, filter_by_month
from modelyard.operators.validation import QualityObserver
from modelyard.session import resolve_output_dir, run_concurrently
from modelyard.sources.files import read_dataset, replace_partitions, write_dataset
from modelyard.sources.filesystem import exists
from modelyard.sources.monthly import (
    RawMonth,
    compute_month_fingerprints,
    list_available_months,
    read_months,
    join_path_template,
)
from modelyard.sources.schemas import TRIPS_SCHEMA
from modelyard.sources.tables import read_table, create_small_dataframe

logger = logging.getLogger(__name__)

PATH_TEMPLATE = "trips_{year}-{month:02d}.parquet"

# Maps column names in the public green and yellow taxi trip records to the names used in this project.
SOURCE_COLUMN_ALIASES = {
    "VendorID": "vendor_id",
    "lpep_pickup_datetime": "pickup_datetime",
    "lpep_dropoff_datetime": "dropoff_datetime",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "RatecodeID": "rate_code",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
}

LOAD_REPORT_SCHEMA = """
    file_month string, path string, row_count bigint, null_pct double, low_volume boolean, high_nulls boolean,
    absent array<string>, extra array<string>, retyped array<string>, unfit_rows bigint
"""
_CONFORMANCE_SCHEMA = """
    column_name string, stored_type string, row_count bigint, null_rows bigint, unfit_rows bigint,
    unfit_example string, file_month string
"""
_FINGERPRINTS_SCHEMA = "file_month string, edition string"
_SYNC_REPORT_SCHEMA = """
    file_month string, status string, problem string,
    row_count bigint, null_pct double, low_volume boolean, high_nulls boolean
"""
_CHECKS_SCHEMA = """
    file_month string, raw_rows bigint, kept_rows bigint, avg_duration double, null_pct double,
    emptiest_column string, out_of_range_rows bigint, low_volume boolean, high_nulls boolean
"""


def trip_raw_files_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    template: str = PATH_TEMPLATE,
    months: Sequence[Sequence[int]] = ((2025, 1), (2025, 2)),
    min_rows: int = MIN_ROWS,
    max_null_pct: float = MAX_NULL_PCT,
    aliases: Mapping[str, str] = SOURCE_COLUMN_ALIASES,
    set_aside: bool = False,
) -> DataFrame:
    """Load raw monthly files matching a path template into the partitioned table that the other trip jobs read.

    ``template`` is relative to ``data_dir``, and ``months`` are (year, month) pairs. Columns are matched by name,
    ignoring case and order, or through ``aliases``; missing columns become null and extra ones are dropped. A missing
    month, or a value that can't be cast to its column's type, fails the job before any month is written. No rows are
    filtered out, and each row is assigned to the month in its file path.

    The files are read once. Each month's row and null counts are collected during that scan, logged as warnings if
    they breach a threshold, and saved with any schema differences in ``trip_load_reports``. Reloading a month
    overwrites only that partition. Returns the full table; ``output_dir`` can then be the ``data_dir`` of other jobs.

    With ``set_aside``, invalid values don't fail the job. Their rows are quarantined in ``unfit_trips`` with a
    warning, and only the months that have such rows are read a second time.
    """
    folder = resolve_output_dir(spark, output_dir)
    schema = _source_schema()
    raw_months = read_months(
        spark, join_path_template(data_dir, template), months, schema, aliases
    )
    if set_aside:
        input_observers = {
            month.name: QualityObserver(month.lenient_rows()) for month in raw_months
        }
        valid_dfs = {
            name: observer.rows.filter(F.size(INVALID_VALUES_COL) == 0).drop(
                INVALID_VALUES_COL
            )
            for name, observer in input_observers.items()
        }
        output_observers = {
            name: QualityObserver(valid_df, schema.names)
            for name, valid_df in valid_dfs.items()
        }
    else:
        input_observers = output_observers = {
            month.name: QualityObserver(month.rows(), schema.names)
            for month in raw_months
        }
    with refusals_as_errors():
        _overwrite_months(output_observers, f"{folder}/trips.parquet")
    invalid_counts = {
        name: input_observers[name].findings().row_count - observer.findings().row_count
        for name, observer in output_observers.items()
    }
    _write_quarantine(spark, raw_months, invalid_counts, folder)

    reports = []
    for month in raw_months:
        metrics = output_observers[month.name].findings()
        check_results = metrics.verdict(f"Month {month.name}", min_rows, max_null_pct)
        source_info = {
            "file_month": month.name,
            "path": month.path,
            **month.differences()._asdict(),
        }
        reports.append(
            {
                **source_info,
                "row_count": metrics.row_count,
                "unfit_rows": invalid_counts[month.name],
                **check_results,
            }
        )
    replace_partitions(
        create_small_dataframe(spark, reports, LOAD_REPORT_SCHEMA),
        f"{folder}/trip_load_reports",
        "file_month",
        "json",
    )
    return read_dataset(spark, f"{folder}/trips.parquet", TRIPS_SCHEMA)


def trip_raw_files_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    template: str = PATH_TEMPLATE,
    min_rows: int = MIN_ROWS,
    max_null_pct: float = MAX_NULL_PCT,
    aliases: Mapping[str, str] = SOURCE_COLUMN_ALIASES,
    set_aside: bool = False,
) -> DataFrame:
    """Incrementally sync the ``trips`` table with the source directory, loading only new or republished months.

    This is the scheduled variant of ``trip_raw_files_load``: it discovers the months itself, and opens no files for
    a month whose file listing fingerprint is unchanged since its last load. Each month that has source files, now or
    in a previous run, gets a ``status``:

    - 'new' or 'changed': it was loaded. A month that was deleted from the table counts as new again.
    - 'unchanged': nothing was read or written.
    - 'refused': it failed to load, with the error in ``problem``. Other months still load, and the next run retries it.
    - 'withdrawn': its source files were removed.

    A refused or withdrawn month keeps its existing rows. The other columns describe the stored data, and are null if
    there is none. Fingerprints are computed before the files are read and saved after the data is written, so neither
    an interrupted run nor a concurrent upload leaves a month permanently stale.
    """
    folder = resolve_output_dir(spark, output_dir)
    months = {
        format_year_month(*month): month
        for month in list_available_months(spark, data_dir, template)
    }
    source_fingerprints = compute_month_fingerprints(
        spark, join_path_template(data_dir, template), months.values()
    )
    load_reports = _read_load_reports(spark, folder)
    fingerprint_rows = read_dataset(
        spark, f"{folder}/trip_editions", _FINGERPRINTS_SCHEMA, "json"
    ).collect()
    loaded_fingerprints = {
        name: fingerprint
        for name, fingerprint in fingerprint_rows
        if name in load_reports
    }

    def load_months(names: Sequence[str]) -> dict[str, str]:
        """Load the months in one job, bisecting on failure to isolate the bad ones. Return the errors by month."""
        try:
            requested_months = [months[name] for name in names]
            trip_raw_files_load(
                spark,
                data_dir,
                folder,
                template,
                requested_months,
                min_rows,
                max_null_pct,
                aliases,
                set_aside,
            )
        except ValueError as error:
            if midpoint := len(names) // 2:
                return load_months(names[:midpoint]) | load_months(names[midpoint:])
            logger.warning("Month %s is refused: %s", names[0], error)
            return {names[0]: str(error)}
        fingerprints_df = create_small_dataframe(
            spark,
            [(name, source_fingerprints[name]) for name in names],
            _FINGERPRINTS_SCHEMA,
        )
        replace_partitions(
            fingerprints_df, f"{folder}/trip_editions", "file_month", "json"
        )
        return {}

    pending_months = sorted(
        name
        for name, fingerprint in source_fingerprints.items()
        if fingerprint != loaded_fingerprints.get(name)
    )
    errors = {}
    if pending_months:
        errors = load_months(pending_months)
        load_reports = _read_load_reports(spark, folder)
    statuses = dict.fromkeys(loaded_fingerprints, "withdrawn") | dict.fromkeys(
        source_fingerprints, "unchanged"
    )
    statuses |= {
        name: "changed" if name in loaded_fingerprints else "new"
        for name in pending_months
    } | dict.fromkeys(errors, "refused")
    rows = (
        {
            **load_reports.get(name, {}),
            "file_month": name,
            "status": status,
            "problem": errors.get(name),
        }
        for name, status in sorted(statuses.items())
    )
    return create_small_dataframe(spark, rows, _SYNC_REPORT_SCHEMA)


def trip_raw_files_audit(
    spark: SparkSession,
    data_dir: str,
    template: str = PATH_TEMPLATE,
    months: Sequence[Sequence[int]] | None = None,
    aliases: Mapping[str, str] = SOURCE_COLUMN_ALIASES,
) -> DataFrame:
    """Audit the monthly source files for schema drift and for columns with values that would fail a load.

    Unlike a load, this doesn't stop at the first invalid value. It reads ``months`` (by default all available months)
    once and writes nothing. For each month and ``trips`` column it reports ``stored_types`` (empty if the column is
    missing), null and invalid value counts, and an example. A month loads if and only if it has no ``unfit_rows``.

    ``change`` is 'added', 'dropped' or 'retyped' where the stored types differ from the previous readable month.
    A missing or unreadable month gets a single row that reports only its ``problem``.
    """
    year_months = (
        list_available_months(spark, data_dir, template) if months is None else months
    )
    requested_months = {format_year_month(*month): month for month in year_months}
    schema = _source_schema()
    errors = {}

    def check_conformance(name: str) -> DataFrame:
        try:
            [month] = read_months(
                spark,
                join_path_template(data_dir, template),
                [requested_months[name]],
                schema,
                aliases,
            )
        except (FileNotFoundError, ValueError) as error:
            errors[name] = str(error)
            return create_small_dataframe(spark, [], _CONFORMANCE_SCHEMA)
        return month.fit().withColumn("file_month", F.lit(name))

    conformance_df = reduce(
        DataFrame.union,
        run_concurrently(spark, check_conformance, requested_months),
        create_small_dataframe(spark, [], _CONFORMANCE_SCHEMA),
    )
    column_stats = conformance_df.groupBy("file_month", "column_name").agg(
        F.sort_array(F.collect_set("stored_type")).alias("stored_types"),
        *(F.sum(name).alias(name) for name in ("row_count", "null_rows", "unfit_rows")),
        F.min("unfit_example").alias("unfit_example"),
    )
    current_types = F.col("stored_types")
    previous_types = F.lag(current_types).over(
        Window.partitionBy("column_name").orderBy("file_month")
    )
    change = (
        F.when(F.size(previous_types) == 0, "added")
        .when(F.size(current_types) == 0, "dropped")
        .otherwise("retyped")
    )
    errors_df = create_small_dataframe(
        spark, errors.items(), "file_month string, problem string"
    )
    return column_stats.withColumn(
        "change", F.when(current_types != previous_types, change)
    ).unionByName(errors_df, allowMissingColumns=True)


def unfit_trips(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rows quarantined by each month's latest load: their valid values, plus ``unfit_values`` as strings."""
    return read_dataset(
        spark,
        f"{output_dir}/unfit_trips",
        f"{TRIPS_SCHEMA}, {INVALID_VALUES_COL} map<string, string>",
    )


def trip_month_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[str] | None = None,
    min_rows: int = MIN_ROWS,
    max_null_pct: float = MAX_NULL_PCT,
) -> DataFrame:
    """Write each month's valid trips as Parquet, and run quality checks in the same scan.

    Produces the same counts and warnings as ``trip_month_ingest``, which rereads the trips and shuffles to compute its
    median. Also reports the column with the most nulls, and how many written trips have an out-of-range zone or distance.
    """
    trips = read_table(spark, data_dir, "trips")
    raw_observers = {
        name: QualityObserver(filter_by_month(trips, name))
        for name in (list_months(trips) if months is None else months)
    }
    out_of_range = reduce(
        lambda a, b: a | b,
        (~is_valid(F.col(name)) for name, is_valid in INPUT_VALIDATORS.items()),
    )
    aggregations = {
        "avg_duration": F.avg("duration"),
        "out_of_range_rows": F.count_if(out_of_range),
    }
    columns = filter_valid_trips(trips).drop("file_month").columns
    valid_observers = {
        name: QualityObserver(
            filter_valid_trips(observer.rows), columns, **aggregations
        )
        for name, observer in raw_observers.items()
    }
    _overwrite_months(
        valid_observers, f"{resolve_output_dir(spark, output_dir)}/checked_trips"
    )

    def build_report(name: str) -> dict[str, object]:
        metrics = valid_observers[name].findings()
        row_counts = {
            "raw_rows": raw_observers[name].findings().row_count,
            "kept_rows": metrics.row_count,
        }
        check_results = metrics.verdict(f"Month {name}", min_rows, max_null_pct)
        return {
            "file_month": name,
            **row_counts,
            **metrics.measures,
            "emptiest_column": metrics.emptiest_column,
            **check_results,
        }

    return create_small_dataframe(
        spark, map(build_report, valid_observers), _CHECKS_SCHEMA
    )


def _source_schema() -> StructType:
    return StructType(
        [
            field
            for field in StructType.fromDDL(TRIPS_SCHEMA)
            if field.name != "file_month"
        ]
    )


def _write_quarantine(
    spark: SparkSession, raw: Sequence[RawMonth], counts: Mapping[str, int], folder: str
) -> None:
    """Overwrite the quarantine partitions of these months, clearing any that no longer have invalid rows."""
    for month in raw:
        if counts[month.name]:
            logger.warning(
                "Month %s has %d rows whose values don't fit.",
                month.name,
                counts[month.name],
            )
            invalid_df = (
                month.lenient_rows()
                .filter(F.size(INVALID_VALUES_COL) > 0)
                .withColumn("file_month", F.lit(month.name))
            )
            replace_partitions(invalid_df, f"{folder}/unfit_trips", "file_month")
        elif exists(
            spark, partition_path := f"{folder}/unfit_trips/file_month={month.name}"
        ):
            write_dataset(month.lenient_rows().limit(0), partition_path)


def _read_load_reports(spark: SparkSession, folder: str) -> dict[str, dict]:
    """Return the load report of each month still in the table. Empty months don't need a partition directory."""
    return {
        report.file_month: report.asDict()
        for report in read_dataset(
            spark, f"{folder}/trip_load_reports", LOAD_REPORT_SCHEMA, "json"
        ).collect()
        if not report.row_count
        or exists(spark, f"{folder}/trips.parquet/file_month={report.file_month}")
    }


def _overwrite_months(observers: Mapping[str, QualityObserver], path: str) -> None:
    """Overwrite these month partitions in one Spark job without a shuffle, so that either all or none are written."""
    if month_dfs := [
        observer.rows.withColumn("file_month", F.lit(name))
        for name, observer in observers.items()
    ]:
        replace_partitions(reduce(DataFrame.union, month_dfs), path, "file_month")
    for name, observer in observers.items():
        if not observer.findings().row_count and exists(
            observer.rows.sparkSession, partition_path := f"{path}/file_month={name}"
        ):
            write_dataset(
                create_small_dataframe(
                    observer.rows.sparkSession, [], observer.rows.schema
                ),
                partition_path,
            )
