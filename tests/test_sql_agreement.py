"""Check that every job with a reference SQL statement returns the same rows and has a scalable physical plan."""

from contextlib import ExitStack

import pytest

from modelyard import catalog
from modelyard.session import run_concurrently
from tests.support import assert_matches_sql, large_input_paths, settings

JOBS = sorted(catalog.get_sql_statements())
FORBIDDEN_PLAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")

# This job computes its exact p-value with an Arrow UDF on one row per batch. No prediction rows are sent to Python.
ALLOWED_PLAN_NODES = {"prediction_batch_drift": ["EvalPython"]}


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def failures(request, spark):
    """Map each job name to its exception, or None if it passed. Jobs run concurrently to keep the suite fast.

    The edge-case tables use the large-input code paths and a time zone with daylight saving time.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def check_job(name):
        try:
            result = catalog.get_jobs()[name](spark, data_dir)
            assert_matches_sql(result, name, data_dir)
            plan = result._jdf.queryExecution().executedPlan().toString()
            assert [
                node for node in FORBIDDEN_PLAN_NODES if node in plan
            ] == ALLOWED_PLAN_NODES.get(name, [])
        except Exception as error:
            return name, error
        return name, None

    with ExitStack() as stack:
        if request.param == "odd_dir":
            stack.enter_context(large_input_paths(spark))
            stack.enter_context(
                settings(spark, {"spark.sql.session.timeZone": "America/New_York"})
            )
        return dict(
            run_concurrently(spark, check_job, sorted(selected_jobs), parallelism=5)
        )


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(failures, name):
    if failures[name]:
        raise failures[name]
