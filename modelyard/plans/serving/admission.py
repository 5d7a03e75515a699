"""Validate incoming batch files with untrusted schemas against the model signature before scoring them."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.functions.trips import has_model_inputs
from modelyard.ml.serving import PackagedModel, package_deployed_export
from modelyard.ml.signature import SignatureViolation, Signature
from modelyard.operators.predictions import PREDICTED_COL
from modelyard.plans.serving.drops import (
    batch_drop_files,
    parse_batch_id,
    input_file_batch_id,
    list_batch_paths,
    deduplicate_by_row_id,
)
from modelyard.plans.serving.prediction_store import PredictionStore
from modelyard.session import checkpoint, resolve_output_dir, run_concurrently
from modelyard.sources.files import (
    NotParquetError,
    read_parquet_with_schema,
    rebalance_for_write,
    replace_partitions,
    group_paths_by_schema,
)
from modelyard.sources.tables import create_small_dataframe

logger = logging.getLogger(__name__)

REJECTIONS_SCHEMA = "batch_id string, path string, column_name string, found_type string, expected_type string"

_VALIDATION_RESULT_SCHEMA = "batch_id string, accepted boolean, missing_columns array<string>, mistyped_columns array<string>"
_ROW_ID_SIGNATURE = Signature("row_id bigint")

PathsBySchema = Mapping[StructType, list[str]]


def model_signature_enforcement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drops_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the batches that match the saved model signature, and reject the rest, reporting the invalid columns.

    Each batch's file schemas are validated before any of its rows are scored. Any column order, extra columns and
    types that cast losslessly to the signature's are allowed. A non-Parquet batch is treated as missing every column.
    Rejections are written to ``refused_drops`` with the actual types and never block other batches. In accepted
    batches, rows with missing model inputs are quarantined. Retries do not duplicate predictions.

    Defaults to the batches written by ``batch_drop_files`` and the latest exported boosted model.
    """
    output_root = resolve_output_dir(spark, output_dir)
    if drops_dir is None:
        batch_drop_files(spark, data_dir, output_root)
    if model_dir is None:
        package_deployed_export(
            spark, data_dir, model_dir := f"{output_root}/admission/model"
        )
    model = PackagedModel.load(spark, model_dir)
    batch_paths = {
        parse_batch_id(path): path
        for path in list_batch_paths(spark, drops_dir or f"{output_root}/batch_drops")
    }
    batch_schemas = dict(
        zip(
            batch_paths,
            run_concurrently(
                spark, lambda path: _discover_schemas(spark, path), batch_paths.values()
            ),
            strict=True,
        )
    )
    violations = {
        batch_id: _find_violations(model.signature, schemas)
        for batch_id, schemas in batch_schemas.items()
    }
    _write_rejections(
        spark, batch_paths, violations, f"{output_root}/admission/refused_drops"
    )

    accepted_ids = [batch_id for batch_id in batch_paths if not violations[batch_id]]
    trips = checkpoint(
        deduplicate_by_row_id(
            _read_batches(
                spark,
                [batch_schemas[batch_id] for batch_id in accepted_ids],
                model.signature,
            )
        )
    )
    incomplete_trips = rebalance_for_write(
        trips.filter(~has_model_inputs()), "batch_id"
    )
    replace_partitions(
        incomplete_trips,
        f"{output_root}/admission/rejected_trips",
        "batch_id",
        covering=accepted_ids,
    )
    store = PredictionStore(spark, f"{output_root}/admission/predictions")
    store.save(trips.filter(has_model_inputs()), accepted_ids, model)

    rejected_rows = _read_batches(
        spark,
        [batch_schemas[batch_id] for batch_id in batch_paths if violations[batch_id]],
    )
    input_counts = (
        trips.select("batch_id")
        .union(rejected_rows)
        .groupBy("batch_id")
        .agg(F.count("*").alias("trips_read"))
    )
    agg_exprs = F.count("*").alias("records_saved"), F.avg(PREDICTED_COL).alias(
        "avg_duration"
    )
    report = (
        create_small_dataframe(
            spark,
            map(_build_validation_result, violations, violations.values()),
            _VALIDATION_RESULT_SCHEMA,
        )
        .join(input_counts, "batch_id", "left")
        .join(
            store.read(accepted_ids).groupBy("batch_id").agg(*agg_exprs),
            "batch_id",
            "left",
        )
    )
    return report.fillna(0, ["trips_read", "records_saved"])


def _discover_schemas(spark: SparkSession, path: str) -> PathsBySchema:
    try:
        return group_paths_by_schema(spark, path)
    except NotParquetError:
        return {}


def _find_violations(
    signature: Signature, paths_by_schema: PathsBySchema
) -> list[SignatureViolation]:
    return sorted(
        {
            violation
            for schema in paths_by_schema or [StructType()]
            for violation in signature.faults(schema)
        },
        key=str,
    )


def _build_validation_result(batch: str, faults: list[SignatureViolation]) -> tuple:
    missing_columns = sorted(
        {violation.column_name for violation in faults if not violation.found_type}
    )
    return (
        batch,
        not faults,
        missing_columns,
        sorted({violation.column_name for violation in faults if violation.found_type}),
    )


def _write_rejections(
    spark: SparkSession,
    batch_paths: dict[str, str],
    faults: dict[str, list[SignatureViolation]],
    path: str,
) -> None:
    for batch_id in filter(faults.get, batch_paths):
        logger.warning(
            "Drop %s is refused: %s.",
            batch_paths[batch_id],
            "; ".join(map(str, faults[batch_id])),
        )
    rows = [
        (batch_id, batch_paths[batch_id], *violation)
        for batch_id in batch_paths
        for violation in faults[batch_id]
    ]
    replace_partitions(
        create_small_dataframe(spark, rows, REJECTIONS_SCHEMA),
        path,
        "batch_id",
        "json",
        covering=list(batch_paths),
    )


def _read_batches(
    spark: SparkSession,
    batches: list[PathsBySchema],
    signature: Signature | None = None,
) -> DataFrame:
    """Read each row's ``batch_id``, plus ``row_id`` and the model inputs if given a signature, in one scan per schema."""
    paths_by_schema = {}
    for schema, paths in (
        schema_group for batch in batches for schema_group in batch.items()
    ):
        paths_by_schema.setdefault(schema, []).extend(paths)

    def read_schema_group(schema: StructType) -> DataFrame:
        df = read_parquet_with_schema(
            spark, schema, paths_by_schema[schema]
        ).withColumn("batch_id", input_file_batch_id())
        if signature is None:
            return df.select("batch_id")
        row_id = F.lit(None) if _ROW_ID_SIGNATURE.faults(schema) else F.col("row_id")
        return signature.enforce(
            df.select(
                "batch_id", row_id.cast("bigint").alias("row_id"), *signature.inputs
            )
        )

    ddl_fields = [
        "batch_id string",
        *([_ROW_ID_SIGNATURE.ddl, signature.ddl] if signature else []),
    ]
    return reduce(
        DataFrame.union,
        map(read_schema_group, paths_by_schema),
        create_small_dataframe(spark, [], ", ".join(ddl_fields)),
    )
