"""Streaming alerts for hours with zero or unusually low prediction volume.

An aggregation emits no row for an hour without input, so detecting empty hours requires a timer. State is keyed by
hour of day, and each of the 24 keys stores its count for every day so far, which is enough to compute its expected
count. An event-time timeout fires as soon as the watermark passes a key's next hour, whether or not that hour had rows.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from modelyard.functions.dates import timestamp_ntz_literal
from modelyard.operators.predictions import SAVED_AT_COL
from modelyard.session import resolve_output_dir
from modelyard.shipping import ship_package
from modelyard.streaming.runner import run_micro_batches, stream_table_in_chunks
from modelyard.streaming.sinks import WindowSink

logger = logging.getLogger(__name__)

# Hours are indexed from this date because Spark's watermark can't be negative. One hour maps to one watermark second.
_EPOCH_DATE = "0001-01-01"
_HOURS_PER_DAY = 24

_PARTIAL_COUNTS_SCHEMA = pa.schema(
    dict.fromkeys(("hour", "rows", "newest"), pa.int64())
)
_ALERT_STATUS_SCHEMA = "prediction_count bigint, expected_count double, alert string, previous_alert string"


class _HourlyCountHistory(NamedTuple):
    """State for one hour of day: its daily row counts from hour ``first`` to the stream's ``newest`` hour."""

    first: int
    newest: int
    counts: list[int]

    def hours(self) -> range:
        return range(self.first, self.newest + 1, _HOURS_PER_DAY)

    def next_to_close(self) -> int:
        return max(
            self.first, self.newest + (self.first - self.newest) % _HOURS_PER_DAY
        )


@dataclass(frozen=True)
class VolumeAlertRule:
    """Flags an hour as 'silent' if it has no rows, or 'low' if its count is below ``low_share`` of the expected count.

    The expected count is the mean for the same hour of day over up to ``days`` preceding days.
    """

    days: int = 7
    low_share: float = 0.5

    def __post_init__(self):
        if self.days < 1:
            raise ValueError("An expectation needs at least one earlier day.")

    def judge(self, history: _HourlyCountHistory) -> pd.DataFrame:
        """Return each hour's count, expected count and alert. The latest hour is still open, so it has no alert."""
        counts = pd.Series(history.counts, history.hours(), "int64")
        trailing_window = counts.rolling(self.days, min_periods=1, closed="left")
        expected = trailing_window.sum() / trailing_window.count()
        conditions = [
            counts.index == history.newest,
            counts == 0,
            counts < self.low_share * expected,
        ]
        alert = np.select(conditions, [None, "silent", "low"], None)
        return pd.DataFrame(
            {"prediction_count": counts, "expected_count": expected, "alert": alert}
        )

    def update(
        self, _key: tuple, partial_counts: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Update the state on new counts or a timeout, and yield the hours whose status is new or changed."""
        old_history = (
            _HourlyCountHistory(*state.get)
            if state.exists
            else _HourlyCountHistory(1, 0, [])
        )
        counts = Counter(
            dict(zip(old_history.hours(), old_history.counts, strict=True))
        )
        for pdf in () if state.hasTimedOut else partial_counts:
            counts.update(pdf.groupby("hour")["rows"].sum().to_dict())
        first_hour = min([*counts, old_history.first] if state.exists else counts)
        latest_hour = max(
            old_history.newest, state.getCurrentWatermarkMs() // 1000, *+counts
        )
        new_history = _HourlyCountHistory(
            first_hour,
            latest_hour,
            [
                counts[hour]
                for hour in range(first_hour, latest_hour + 1, _HOURS_PER_DAY)
            ],
        )
        state.update(new_history)
        state.setTimeoutTimestamp(1000 * new_history.next_to_close())

        new_status = self.judge(new_history)
        old_status = self.judge(old_history).reindex(new_status.index)
        is_changed = (
            (new_status != old_status) & (new_status.notna() | old_status.notna())
        ).any(axis=1)
        if is_changed.any():
            yield new_status.assign(
                hour=new_status.index, previous_alert=old_status["alert"]
            )[is_changed]


def evaluate_hourly_alerts(
    stream_df: DataFrame, time_col: str, rule: VolumeAlertRule = VolumeAlertRule()
) -> DataFrame:
    """Return a stream of the hours whose count, expected count or ``alert`` changed, with their ``previous_alert``.

    Each task pre-aggregates by hour, so only a few partial counts reach the stateful operator regardless of volume.
    """
    ship_package(stream_df.sparkSession)
    one_hour = F.expr("INTERVAL 1 HOUR")
    hours_df = stream_df.select(
        F.call_function(
            "div", F.col(time_col) - timestamp_ntz_literal(_EPOCH_DATE), one_hour
        ).alias("hour")
    )
    partial_counts_df = hours_df.dropna().mapInArrow(
        _count_rows_by_hour, "hour bigint, rows bigint, newest bigint"
    )
    # Only the latest-hour marker rows advance the watermark. Count rows have no event time, so none is dropped as late.
    watermarked_df = partial_counts_df.withColumn(
        "clock", F.timestamp_seconds("newest")
    ).withWatermark("clock", "0 seconds")
    status_df = (
        watermarked_df.where(F.col("clock").isNull())
        .withColumn("hour_of_day", F.pmod("hour", F.lit(_HOURS_PER_DAY)))
        .groupBy("hour_of_day")
        .applyInPandasWithState(
            rule.update,
            f"hour bigint, {_ALERT_STATUS_SCHEMA}",
            "first bigint, newest bigint, counts array<bigint>",
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return status_df.select(
        (timestamp_ntz_literal(_EPOCH_DATE) + F.col("hour") * one_hour).alias(
            "window_start"
        ),
        "*",
    ).drop("hour")


def stream_volume_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_trigger: int | None = None,
    portions: int = 3,
    days: int = VolumeAlertRule.days,
    low_share: float = VolumeAlertRule.low_share,
) -> DataFrame:
    """Maintain hourly prediction counts, alerting on hours that are empty or far below their expected count.

    An alert is raised as soon as a later hour has rows, and cleared if late data invalidates it.
    ``read_alert_changes`` lists each of these transitions once, for downstream notification systems.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    job_dir = f"{output_dir}/stream_alerts"
    sink = _get_hourly_alert_sink(spark, output_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.upsert(batch_df, batch_id)
        if (
            raised_count := _filter_alert_changes(batch_df)
            .where(F.col("alert").isNotNull())
            .count()
        ):
            logger.warning(
                "Delivery %d raised an alert on %d hours.", batch_id, raised_count
            )

    predictions_df = stream_table_in_chunks(
        spark,
        data_dir,
        "predictions",
        SAVED_AT_COL,
        job_dir,
        portions,
        files_per_trigger,
    )
    run_micro_batches(
        evaluate_hourly_alerts(
            predictions_df, SAVED_AT_COL, VolumeAlertRule(days, low_share)
        ),
        write_batch,
        job_dir,
        interval,
    )
    return sink.read().drop("previous_alert")


def read_alert_changes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return a row each time an hour's ``alert`` was raised, changed or cleared (null), with its ``delivery``."""
    return _filter_alert_changes(_get_hourly_alert_sink(spark, output_dir).changes())


def _get_hourly_alert_sink(spark: SparkSession, output_dir: str) -> WindowSink:
    schema = f"window_start timestamp_ntz, {_ALERT_STATUS_SCHEMA}"
    return WindowSink(
        spark, f"{output_dir}/stream_alerts/hours", schema, ["window_start"]
    )


def _filter_alert_changes(status_df: DataFrame) -> DataFrame:
    return status_df.where(~F.equal_null("alert", "previous_alert"))


def _count_rows_by_hour(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's row counts by hour, plus a marker row with its latest hour.

    The first 24 hours are zero-filled so that every state key is initialized with its starting hour.
    """
    counts = Counter()
    for batch in batches:
        counts.update(
            {
                entry["values"]: entry["counts"]
                for entry in batch["hour"].value_counts().to_pylist()
            }
        )
    if counts:
        hours = {*counts, *range(min(counts), min(counts) + _HOURS_PER_DAY)}
        rows = [{"hour": hour, "rows": counts[hour]} for hour in hours]
        yield pa.RecordBatch.from_pylist(
            [*rows, {"newest": max(counts)}], _PARTIAL_COUNTS_SCHEMA
        )
