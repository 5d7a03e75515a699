import math
from datetime import timedelta

import pytest

from modelyard.ml.model_registry import ModelRegistry
from modelyard.operators.registry import version_annotations, current_aliases
from modelyard.plans import predictions, tracking
from modelyard.plans.tracking.registry import AliasTable
from modelyard.sources.tables import read_table, create_small_dataframe
from tests.odd_tables import DST_TRANSITION
from tests.support import (
    add_file,
    read_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    copy_tables,
    collect_records,
    stopped_at,
)


def replay_events(events):
    """Return the stage of each model version by replaying deduplicated events in order."""
    stages = {}
    unique_events = {
        (event["event_time"], event["event_id"]): event for event in events
    }
    for _, event in sorted(unique_events.items()):
        version_key = (event["model_name"], event["model_version"])
        if event["event_type"] == "create":
            stages[version_key] = "None"
        elif event["event_type"] == "stage" and event["stage"] is not None:
            for other_key, stage in stages.items():
                if (
                    event["archive_existing"]
                    and other_key[0] == version_key[0]
                    and stage == event["stage"]
                ):
                    stages[other_key] = "Archived"
            stages[version_key] = event["stage"]
    return stages


def collect_stages(versions_df):
    return {
        (row.model_name, row.model_version): row.stage for row in versions_df.collect()
    }


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_stages_match_sequential_event_replay(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = replay_events(read_arrow_table(data_dir, "registry_events").to_pylist())
    assert (
        collect_stages(tracking.registry_current_versions(spark, data_dir)) == expected
    )


def test_stage_audit_matches_event_replay_as_of_prediction_time(
    spark, odd_dir, tmp_path, as_if_large
):
    timestamps = [
        DST_TRANSITION + timedelta(minutes=n // 2, microseconds=-(n % 2))
        for n in range(124)
    ]
    cases = [
        (name, str(n), ts)
        for name in ("eta", "ETA", "x")
        for n in [*range(12), "01"]
        for ts in timestamps
    ]
    columns = (
        "prediction_id",
        "model_name",
        "model_version",
        "prediction_timestamp",
        "model_stage",
    )
    rows = [
        dict(zip(columns, (prediction_id, *case, "Production"), strict=True))
        for prediction_id, case in enumerate(cases)
    ]
    data_dir = add_file(
        copy_tables(odd_dir, tmp_path, "registry_events"), "predictions", rows
    )
    events = read_arrow_table(odd_dir, "registry_events").to_pylist()
    stages_as_of = {
        ts: replay_events(event for event in events if event["event_time"] <= ts)
        for ts in timestamps
    }

    audit_rows = collect_records(
        predictions.prediction_stage_audit(spark, data_dir), "prediction_id"
    )
    for row, (name, version, ts) in zip(audit_rows, cases, strict=True):
        stages = {
            str(number): stage
            for (model, number), stage in stages_as_of[ts].items()
            if model == name
        }
        production_version = max(
            (int(number) for number, stage in stages.items() if stage == "Production"),
            default=None,
        )
        assert (row["registry_stage"], row["production_version"]) == (
            stages.get(version),
            production_version,
        )
        assert row["stage_matches"] is (stages.get(version) == "Production")


def test_annotate_updates_version_description_and_tags(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    schema = "model_name string, run_id string, tags map<string, string>"
    registry.register_all(
        create_small_dataframe(
            spark, [("eta", "a", {"rmse": "4", "owner": "old"})], schema
        ),
        "first",
    )
    registry.annotate("eta", 1, "draft", "A draft", owner="new")
    registry.annotate("eta", 1, "final", "Trained on January")
    [row] = version_annotations(registry.events()).collect()
    assert (row.tags, row.description) == (
        {"rmse": "4", "owner": "new"},
        "Trained on January",
    )


def test_promotion_is_idempotent_on_retry(spark, odd_dir, tmp_path):
    with stopped_at(tracking.registry, "publish"):
        tracking.model_register_and_promote(spark, odd_dir, str(tmp_path))
    versions_df = tracking.model_register_and_promote(spark, odd_dir, str(tmp_path))
    assert_matches_sql(versions_df, "model_register_and_promote", odd_dir)

    existing_event_ids = read_arrow_table(odd_dir, "registry_events")[
        "event_id"
    ].to_pylist()
    events = collect_records(ModelRegistry(spark, f"{tmp_path}/registry").events())
    new_events = [
        event for event in events if event["event_id"] > max(existing_event_ids)
    ]
    tags = {
        event["model_name"]: dict(event["tags"])
        for event in new_events
        if event["event_type"] == "create"
    }
    assert tags == {
        row.model_name: {"rmse": f"{row.rmse:.4f}"}
        for row in versions_df.filter("is_new").collect()
    }
    assert (
        len({event["event_id"] for event in new_events})
        == len(events) - len(existing_event_ids)
        == 2 * len(tags)
    )
    assert replay_events(events) == collect_stages(versions_df)


def test_versions_resolve_by_number_alias_and_stage(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    schema = "model_name string, run_id string, tags map<string, string>"
    for run_id in ("a", "b"):
        registry.register_all(
            create_small_dataframe(spark, [("eta", run_id, {})], schema),
            run_id,
            stage="Staging",
        )
    assert registry.resolve("eta", stage="Staging") == 2
    registry.set_alias("eta", 1, "champion", "crown")
    registry.set_stage("eta", 1, "Staging", "rollback", archive_existing=True)
    assert registry.resolve("eta", alias="champion") == 1
    assert collect_stages(registry.versions("eta")) == {
        ("eta", 1): "Staging",
        ("eta", 2): "Archived",
    }
    with pytest.raises(LookupError, match="no version"):
        registry.set_alias("eta", 3, "champion", "typo")
    with pytest.raises(LookupError, match="no saved files"):
        registry.load("eta", version=1)
    with pytest.raises(ValueError, match="stage must be"):
        registry.set_stage("eta", 1, "Live", "typo")


def test_aliases_converge_with_late_and_duplicate_events_across_restart(
    spark, odd_dir, tmp_path
):
    events_df = read_table(spark, odd_dir, "registry_events")
    alias_table = AliasTable(spark, str(tmp_path))
    with stopped_at(tracking.registry, "write_dataset"):
        alias_table.apply(events_df.filter("minute(event_time) < 30"))
    alias_table.apply(events_df.filter("minute(event_time) >= 20"))
    expected_df = current_aliases(events_df).select(*alias_table.read().columns)
    assert_same_rows(collect_records(alias_table.read()), collect_records(expected_df))


def test_run_search_applies_experiment_and_tag_filters_ordering_and_limit(
    spark, odd_dir
):
    scores = [
        dict(run["metrics"]).get("mae", math.nan)
        for run in read_arrow_table(odd_dir, "experiment_runs").to_pylist()
        if run["experiment"] == "eta" and ("rank", "9") in run["tags"]
    ]
    top_runs_df = tracking.run_search_top(
        spark, odd_dir, ["mae desc"], 3, ["eta"], {"rank": "9"}
    )
    scores_desc = sorted(
        (score for score in scores if not math.isnan(score)), reverse=True
    )
    assert [row["mae"] for row in collect_records(top_runs_df, "rank")] == scores_desc[
        :3
    ]
    with pytest.raises(ValueError, match="Order by"):
        tracking.run_search_top(spark, odd_dir, ["mae sideways"])
