"""Readers for Parquet data that a supplier publishes monthly, at paths templated by year and month."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from string import Formatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.functions.dates import format_year_month
from modelyard.operators.conform import (
    SchemaDiff,
    profile_conformance,
    conform,
    conform_leniently,
    differences,
    rename_aliased_columns,
)
from modelyard.operators.profiling import content_checksum
from modelyard.session import run_concurrently
from modelyard.sources.files import (
    list_files,
    read_parquet_with_schema,
    group_paths_by_schema,
)
from modelyard.sources.filesystem import escape_glob, exists, glob_paths


@dataclass(frozen=True)
class RawMonth:
    """One month of raw data, with one DataFrame per distinct file schema, and the target ``schema``."""

    name: str
    path: str
    tables: Sequence[DataFrame]
    schema: StructType

    def rows(self) -> DataFrame:
        """Return the rows cast to the target schema. Evaluation fails on any non-conforming value."""
        return reduce(
            DataFrame.union,
            (conform(df, self.schema, f"Month {self.name}") for df in self.tables),
        )

    def lenient_rows(self) -> DataFrame:
        """Return the rows cast to the target schema, recording non-conforming values in ``unfit_values``."""
        return reduce(
            DataFrame.union, (conform_leniently(df, self.schema) for df in self.tables)
        )

    def fit(self) -> DataFrame:
        """Return the ``profile_conformance`` result for each file schema."""
        return reduce(
            DataFrame.union,
            (profile_conformance(df, self.schema) for df in self.tables),
        )

    def differences(self) -> SchemaDiff:
        """Return the combined differences between the file schemas and the target schema."""
        diffs_by_kind = zip(
            *(differences(df.schema, self.schema) for df in self.tables), strict=True
        )
        return SchemaDiff(*(sorted(set().union(*diffs)) for diffs in diffs_by_kind))


def build_month_paths(template: str, months: Iterable[Sequence[int]]) -> dict[str, str]:
    """The path of each pair of year and month, by its ``yyyy-MM``. A template is like 'trips_{year}-{month:02d}'."""
    try:
        sample_paths = {
            template.format(year=year, month=month)
            for year in (1, 2)
            for month in (1, 2)
        }
    except (LookupError, ValueError):
        sample_paths = ()
    if len(sample_paths) < 4:
        raise ValueError(
            f"A template has the fields {{year}} and {{month}}, and no others: {template!r}"
        )
    return {
        format_year_month(year, month): template.format(year=year, month=month)
        for year, month in months
    }


def join_path_template(base_dir: str, template: str) -> str:
    """Join ``base_dir`` and ``template``, escaping braces in ``base_dir`` so they aren't parsed as format fields."""
    return f"{base_dir.replace('{', '{{').replace('}', '}}')}/{template}"


def list_available_months(
    spark: SparkSession, base_dir: str, template: str
) -> list[tuple[int, int]]:
    """Return the sorted (year, month) pairs whose templated path exists under ``base_dir``.

    Uses a single listing. Paths that only resemble the template, such as month 13 or an incomplete upload with a
    suffix, are skipped.
    """
    build_month_paths(template, [])
    glob, regex, fields = "", "", []
    for literal, field, _, _ in Formatter().parse(template := template.strip("/")):
        glob = glob + escape_glob(literal)
        regex = regex + re.escape(literal)
        if field:
            glob = f"{glob}?*"
            regex = regex + (r"(\d{4})" if field == "year" else r"(\d\d?)")
            fields.append(field)
    months = []
    for path in glob_paths(spark, base_dir, glob):
        if match := re.search(f"/{regex}$", path):
            year, month = (
                int(match[fields.index(field) + 1]) for field in ("year", "month")
            )
            if (
                year
                and 1 <= month <= 12
                and match[0] == f"/{template.format(year=year, month=month)}"
            ):
                months.append((year, month))
    return sorted(months)


def compute_month_fingerprints(
    spark: SparkSession, template: str, months: Iterable[Sequence[int]]
) -> dict[str, str]:
    """Checksum the file paths, sizes and modification times of each month with data, without opening any file."""
    paths = build_month_paths(template, months)
    listings = run_concurrently(
        spark,
        lambda month: list_files(spark, paths[month]).withColumn("of", F.lit(month)),
        paths,
    )
    if not listings:
        return {}
    files_df = reduce(DataFrame.union, listings)
    return dict(
        files_df.groupBy("of").agg(content_checksum(files_df.columns)).collect()
    )


def read_months(
    spark: SparkSession,
    template: str,
    months: Iterable[Sequence[int]],
    schema: StructType,
    aliases: Mapping[str, str] | None = None,
) -> list[RawMonth]:
    """Read the requested months, each a file or directory, and rename columns with ``rename_aliased_columns``.

    No other month is opened or listed. All missing months are reported in a single error before any data is read.
    """
    paths = build_month_paths(template, months)
    if missing := [
        f"{month} ({path})" for month, path in paths.items() if not exists(spark, path)
    ]:
        raise FileNotFoundError(f"There is no data for month {', '.join(missing)}.")

    def read_month(month: str) -> RawMonth:
        schema_groups = group_paths_by_schema(spark, paths[month]).items()
        dfs = [
            rename_aliased_columns(
                read_parquet_with_schema(spark, *group), aliases or {}
            )
            for group in schema_groups
        ]
        return RawMonth(month, paths[month], dfs, schema)

    return run_concurrently(spark, read_month, sorted(paths))
