"""Tests for model signature enforcement and atomic deployment."""

import os
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DataType

from modelyard import catalog
from modelyard.functions.trips import MODEL_INPUT_COLUMNS
from modelyard.ml.deployment import Deployment, find_latest_model_dir
from modelyard.ml.serving import PackagedModel
from modelyard.ml.signature import SignatureError, is_lossless_cast
from modelyard.operators.predictions import PREDICTED_COL
from modelyard.operators.saved_models import load_deployed_model
from modelyard.plans import serving
from modelyard.plans.serving.admission import REJECTIONS_SCHEMA
from modelyard.sources.deliveries import DeliveryDataset
from modelyard.sources.files import read_dataset
from modelyard.sources.tables import read_table, create_small_dataframe
from tests.support import collect_records, stopped_at, count_parquet_rows

# Target type -> (source types that cast losslessly, source types that do not).
TYPE_COMPATIBILITY_CASES = {
    "bigint": (
        ["tinyint", "int", "bigint", "decimal(18)", "void"],
        ["double", "decimal(19)", "decimal(3,1)", "string"],
    ),
    "double": (
        ["float", "int", "decimal(15)"],
        ["bigint", "decimal(16)", "decimal(2,1)", "string", "boolean"],
    ),
    "float": (["smallint", "float"], ["int", "double"]),
    "decimal(12,2)": (
        ["int", "decimal(11,1)"],
        ["bigint", "decimal(12,1)", "decimal(5,3)", "float"],
    ),
    "array<bigint>": (["array<int>"], ["array<double>", "bigint"]),
    "string": (["string"], ["int", "binary"]),
}


@pytest.fixture(scope="module")
def model(spark, odd_dir):
    return PackagedModel.of_export(
        load_deployed_model(read_table(spark, odd_dir, "saved_models"))
    )


@pytest.mark.parametrize("target", TYPE_COMPATIBILITY_CASES)
def test_cast_is_lossless_only_if_target_represents_all_source_values(spark, target):
    compatible, incompatible = TYPE_COMPATIBILITY_CASES[target]
    accepted = [
        source
        for source in compatible + incompatible
        if is_lossless_cast(DataType.fromDDL(target), DataType.fromDDL(source))
    ]
    assert accepted == compatible


def test_score_accepts_reordered_and_narrower_columns_and_reports_invalid_ones(
    spark, model
):
    input_df = create_small_dataframe(spark, [(7, 1, 3.5)], model.signature.ddl)
    narrow_schema = (
        "trip_distance float, note string, do_location_id tinyint, pu_location_id int"
    )
    scored_row = model.score(
        create_small_dataframe(spark, [(3.5, "kept", 1, 7)], narrow_schema)
    ).first()
    assert (scored_row.note, scored_row[PREDICTED_COL]) == (
        "kept",
        model.score(input_df).first()[PREDICTED_COL],
    )
    with pytest.raises(
        SignatureError,
        match="do_location_id is missing, but must be bigint; pu_location_id is double",
    ):
        model.score(input_df.selectExpr("double(pu_location_id)", "trip_distance"))


def test_drops_are_validated_independently_against_saved_signature(
    spark, model, tmp_path
):
    def write_drop(day, suffix="", **columns):
        path = tmp_path / "drops" / f"taxi_batch_2025010{day}_000000{suffix}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.table(
                dict(zip(MODEL_INPUT_COLUMNS, ([7, 7, 7], [1, 1, None], [2.0] * 3)))
                | columns
            ),
            path,
        )
        return path

    def run_enforcement():
        dirs = (f"{tmp_path}/{name}" for name in ("out", "drops", "model"))
        report_df = serving.model_signature_enforcement(spark, "no tables", *dirs)
        rejections_df = read_dataset(
            spark, f"{tmp_path}/out/admission/refused_drops", REJECTIONS_SCHEMA, "json"
        )
        return [
            tuple(row.values())[1:6] for row in collect_records(report_df, "batch_id")
        ], sorted(rejections_df.collect())

    model.save(spark, f"{tmp_path}/model")
    write_drop(1, row_id=[1, 1, 2])
    write_drop(2, "/a", pu_location_id=pa.array([7, 7, 7], pa.int16()))
    write_drop(2, "/b", row_id=["x", "x", "y"])
    write_drop(3, "/a")
    write_drop(3, "/b", trip_distance=[2, 2, 2])
    # Deliberately invalid Parquet.
    write_drop(4).write_text("corrupted")
    report, rejections = run_enforcement()
    assert report == [
        (True, [], [], 2, 1),
        (True, [], [], 6, 4),
        (False, [], ["trip_distance"], 6, 0),
        (False, sorted(MODEL_INPUT_COLUMNS), [], 0, 0),
    ]
    assert len(rejections) == 4 and rejections[0][2:] == (
        "trip_distance",
        "bigint",
        "double",
    )

    write_drop(3, "/b")
    report, rejections = run_enforcement()
    assert report[2] == (True, [], [], 6, 4) and len(rejections) == 3
    assert [
        count_parquet_rows(tmp_path / "out/admission" / name)
        for name in ("predictions", "rejected_trips")
    ] == [9, 5]


def test_most_recently_modified_model_is_deployed_atomically(spark, model, tmp_path):
    deployment = Deployment(spark, f"{tmp_path}/live")
    models_dir = tmp_path / "my models"
    with pytest.raises(LookupError, match="No model is deployed"):
        deployment.model()
    (models_dir / "unfinished" / "model").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="no model folder"):
        find_latest_model_dir(spark, str(models_dir))

    for version, mtime in {"1": 2e9, "2": 1e9}.items():
        replace(model, model_version=version).save(spark, f"{models_dir}/v{version}")
        for file in (models_dir / f"v{version}").rglob("*"):
            os.utime(file, (mtime, mtime))
    deployment.deploy(find_latest_model_dir(spark, str(models_dir)))
    with stopped_at(DeliveryDataset, "write"):
        deployment.deploy(f"{models_dir}/v2")
    assert (
        deployment.model().model_version == "1"
        and deployment.model().model.nodes == model.model.nodes
    )
    for source_dir in (
        f"{models_dir}/v2",
        f"{models_dir}/v2",
        f"{deployment.path}/releases/1",
    ):
        deployment.deploy(source_dir)
    assert [
        row["model_version"] for row in collect_records(deployment.history(), "release")
    ] == ["1", "2", "1"]
