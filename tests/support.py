"""Helpers for building input tables and comparing results."""

import itertools
import math
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard import catalog
from modelyard.operators import joins
from modelyard.sources.schemas import TABLES


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def large_input_paths(spark):
    """Force large-input code paths on small data: multiple shuffle partitions and no size-based broadcast joins."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "4",
    }
    with settings(spark, overrides), mock.patch.object(joins, "BROADCAST_BYTES", -1):
        yield


@contextmanager
def spark_jobs(spark):
    """Yield a list that is populated on exit with the stage count of each Spark job run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stage_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stage_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_counts += [
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in sorted(tracker.getJobIdsForGroup(job_group))
    ]


def count_shuffled_rows(spark, job, *args):
    """Run a job and count the shuffle records written across the executed plans of its checkpoints and result."""

    def count_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            count_shuffle_records(node.children().apply(k))
            for k in range(node.children().size())
        )

    df_class = type(spark.range(0))
    with mock.patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint:
        result = job(spark, *args)
    result.collect()
    executed_dfs = [result, *(call.args[0] for call in checkpoint.call_args_list)]
    return sum(
        count_shuffle_records(df._jdf.queryExecution().executedPlan())
        for df in executed_dfs
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(owner, name, call=1):
    """Inject a crash on the given call (1-based) to the patched function, and assert that the block fails with it."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, crash_on_nth_call), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def add_file(data_dir, table, rows):
    """Append a Parquet file to an input table. ``rows`` is an Arrow table, or dicts whose missing keys become null."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(TABLES[table]))
        )
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def read_arrow_table(data_dir, table):
    """Read an input table with PyArrow, bypassing Spark."""
    return pq.read_table(Path(data_dir, f"{table}.parquet"))


def copy_tables(source_dir, data_dir, *tables):
    """Copy the given input tables from ``source_dir`` to ``data_dir``, appending to any existing data."""
    for table in tables:
        add_file(data_dir, table, read_arrow_table(source_dir, table))
    return str(data_dir)


def collect_records(df, *sort_columns):
    """Collect a DataFrame as a list of dicts, sorted by the given columns."""
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: _value_sort_key([row[name] for name in sort_columns]),
    )


def get_file_mtimes(directory):
    """Return the modification time of every file under a directory, for change detection."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def count_parquet_rows(directory):
    """Return the total row count of all Parquet files under a directory."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(directory).rglob("*.parquet")
    )


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result, job_name, data_dir):
    """Assert that the result has the same columns and rows as the job's reference SQL query."""
    expected = run_sql(catalog.get_sql_statements()[job_name], data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(collect_records(result), expected.to_pylist())


def assert_same_rows(actual, expected):
    """Assert that both lists contain the same rows, ignoring order and allowing for floating-point error."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert _is_close(left, right), f"\n{left}\n{right}"


def _row_sort_key(row):
    """Return a sort key with non-float values first, so floating-point error can't change how rows are paired."""
    return _value_sort_key(
        sorted(row.values(), key=lambda value: isinstance(value, float))
    )


def _value_sort_key(value):
    if isinstance(value, dict):
        return _value_sort_key(list(value.values()))
    if isinstance(value, list):
        return ("list", [_value_sort_key(item) for item in value])
    if isinstance(value, int | float):
        return ("number", round(value, 7))
    return (type(value).__name__, value if value is not None else 0)


def _is_close(left, right):
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _is_close(left[key], right[key]) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right
