"""Structured Streaming jobs.

Each job reads tables as file streams and stores its checkpoint and results under ``output_dir``. Rerunning
with the same directory resumes with exactly-once semantics. Without an ``interval``, a job processes all
available data and returns its stored result; with one, it runs indefinitely. ``files_per_trigger`` limits the
micro-batch size. Jobs that accept ``portions`` split a single-file table into that many chunks.
"""

from modelyard.streaming.actuals import stream_match_actuals
from modelyard.streaming.batch_drift import stream_batch_drift
from modelyard.streaming.latency import service_latency_alerts, stream_latency_rollup
from modelyard.streaming.monitors import (
    stream_distance_drift,
    stream_input_quality,
    stream_prediction_anomalies,
    stream_prediction_volume,
    stream_service_errors,
)
from modelyard.streaming.scoring import stream_batch_scoring
from modelyard.streaming.training import stream_incremental_training
from modelyard.streaming.volume_alerts import stream_volume_alerts

__all__ = [
    "service_latency_alerts",
    "stream_batch_drift",
    "stream_batch_scoring",
    "stream_distance_drift",
    "stream_incremental_training",
    "stream_input_quality",
    "stream_latency_rollup",
    "stream_match_actuals",
    "stream_prediction_anomalies",
    "stream_prediction_volume",
    "stream_service_errors",
    "stream_volume_alerts",
]
