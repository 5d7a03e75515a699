"""Registry of all jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from modelyard import streaming
from modelyard.plans import (
    demand,
    duration,
    monitoring,
    predictions,
    promo,
    serving,
    tracking,
    trips,
    users,
)

JOB_MODULES = (
    trips,
    duration,
    users,
    promo,
    demand,
    serving,
    predictions,
    monitoring,
    tracking,
    streaming,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. Each takes a session, the input table directory, and possibly further options."""
    return {
        name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
    }


def get_sql_statements() -> dict[str, str]:
    """Return the equivalent DuckDB query for each job that can be expressed in SQL, assuming default options."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for module in JOB_MODULES
        for file in sorted(
            resources.files(module).iterdir(), key=lambda file: file.name
        )
        if file.name.endswith(".sql")
    }
