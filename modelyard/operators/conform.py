"""Conform externally written tables to a declared schema using lossless casts."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from modelyard.functions.dates import to_utc_timestamp_ntz
from modelyard.operators.reshape import aggregate_columns

INVALID_VALUES_COL = "unfit_values"

_CAST_ERROR_PREFIX = "Refused value: "
_MAX_LONG = 2**63 - 1


class SchemaDiff(NamedTuple):
    """Differences between a source and a target schema. ``retyped`` has entries such as 'rate_code: double -> int'."""

    absent: list[str]
    extra: list[str]
    retyped: list[str]


class _Conversion(NamedTuple):
    """A source column (``stored``) and its cast to the target type (``value``), which is null if the cast fails."""

    stored_type: str | None
    stored: Column
    value: Column

    @property
    def unfit(self) -> Column:
        """The source value as a string if it can't be cast losslessly, otherwise null."""
        return F.when(self.value.isNull(), self.stored.cast("string"))


def differences(source_schema: StructType, target_schema: StructType) -> SchemaDiff:
    """Return the columns that ``conform`` would add, drop and cast."""
    source_fields = _index_fields_by_name(source_schema)
    pairs = [
        (field, source_fields.pop(field.name.lower(), None)) for field in target_schema
    ]
    type_changes = [
        f"{field.name}: {source.dataType.simpleString()} -> {field.dataType.simpleString()}"
        for field, source in pairs
        if source and source.dataType != field.dataType
    ]
    missing_cols = [field.name for field, source in pairs if not source]
    return SchemaDiff(
        missing_cols, [field.name for field in source_fields.values()], type_changes
    )


def rename_aliased_columns(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename columns using an alias-to-canonical-name mapping, matched case-insensitively.

    An alias is skipped if its canonical name already exists. If several aliases share a name, the first listed wins.
    """
    names = {
        lower_name: field.name
        for lower_name, field in _index_fields_by_name(df.schema).items()
    }
    for alias, name in aliases.items():
        if alias.lower() in names and name.lower() not in map(
            str.lower, names.values()
        ):
            names[alias.lower()] = name
    return df.toDF(*names.values())


def conform(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Cast ``df`` to ``schema`` by case-insensitive name, filling missing columns with null and dropping extra ones.

    A plain cast would silently truncate 1.5 or overflow on 2^40. Here a value that can't be cast losslessly fails
    the action that reads it, with an error that includes ``source_name`` and the column; see ``refusals_as_errors``.
    """
    conversions = _build_conversions(df.schema, schema)

    def cast_or_raise(field: StructField) -> Column:
        stored_type, stored, value = conversions[field.name]
        if stored_type in (None, field.dataType.simpleString()):
            return value
        message = f"{_CAST_ERROR_PREFIX}{source_name}, column {field.name}: {field.dataType.simpleString()} can't hold "
        cast_error = F.raise_error(
            F.concat(F.lit(message), _truncate(stored.cast("string")), F.lit("\n"))
        )
        return F.coalesce(value, F.when(stored.isNotNull(), cast_error))

    return df.select(*(cast_or_raise(field).alias(field.name) for field in schema))


def conform_leniently(df: DataFrame, schema: StructType) -> DataFrame:
    """Like ``conform``, but record values that fail the cast as strings in the ``unfit_values`` map column.

    The original column is set to null. The map is empty for valid rows.
    """
    conversions = _build_conversions(df.schema, schema)
    invalid = {name: conversion.unfit for name, conversion in conversions.items()}
    entries = F.map_from_arrays(F.lit(list(invalid)), F.array(*invalid.values()))
    non_null_entries = F.map_filter(entries, lambda _, text: text.isNotNull())
    invalid_map = F.when(
        F.coalesce(*invalid.values()).isNotNull(), non_null_entries
    ).otherwise(F.create_map())
    return df.select(
        *(conversion.value.alias(name) for name, conversion in conversions.items()),
        invalid_map.alias(INVALID_VALUES_COL),
    )


def profile_conformance(df: DataFrame, schema: StructType) -> DataFrame:
    """Profile how each column conforms to ``schema`` in a single aggregation, without failing on invalid values.

    For a missing column, ``stored_type`` is null and all rows count as ``null_rows``. ``unfit_example`` is the
    smallest value that ``conform`` would reject, as a truncated string.
    """
    conversions = _build_conversions(df.schema, schema)

    def build_metrics(name: str) -> dict[str, Column]:
        conversion = conversions[name]
        return {
            "stored_type": F.lit(conversion.stored_type).cast("string"),
            "row_count": F.count("*"),
            "null_rows": F.count_if(conversion.stored.isNull()),
            "unfit_rows": F.count(conversion.unfit),
            "unfit_example": F.min(_truncate(conversion.unfit)),
        }

    return aggregate_columns(df, schema.names, build_metrics, label="column_name")


@contextmanager
def refusals_as_errors() -> Iterator[None]:
    """Re-raise Spark job failures caused by a ``conform`` cast error as a plain ``ValueError``."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if match := re.search(f"{_CAST_ERROR_PREFIX}(.*)", str(error)):
            raise ValueError(match[1]) from None
        raise


def _index_fields_by_name(schema: StructType) -> dict[str, StructField]:
    fields = {field.name.lower(): field for field in schema}
    if len(fields) < len(schema):
        raise ValueError(
            f"Some column names differ only in case: {', '.join(schema.names)}"
        )
    return fields


def _build_conversions(
    source_schema: StructType, target_schema: StructType
) -> dict[str, _Conversion]:
    source_fields = _index_fields_by_name(source_schema)

    def build_conversion(field: StructField) -> _Conversion:
        if (source := source_fields.get(field.name.lower())) is None:
            null_col = F.lit(None).cast(field.dataType)
            return _Conversion(None, null_col, null_col)
        stored = F.col(f"`{source.name.replace('`', '``')}`")
        stored_type = source.dataType.simpleString()
        if stored_type == field.dataType.simpleString():
            return _Conversion(stored_type, stored, stored)
        return _Conversion(
            stored_type, stored, _lossless_cast(stored, source.dataType, field.dataType)
        )

    return {field.name: build_conversion(field) for field in target_schema}


def _truncate(text: Column) -> Column:
    return F.left(text, F.lit(100))


def _lossless_cast(value: Column, source: DataType, target: DataType) -> Column:
    """Cast ``value`` to the target type, returning null if the cast is lossy or unsupported."""
    if isinstance(source, TimestampType) and isinstance(target, TimestampNTZType):
        return to_utc_timestamp_ntz(value)
    if isinstance(source, NumericType) and isinstance(target, NumericType):
        cast_value = value.try_cast(target)
        is_lossless = cast_value.try_cast(source) == value
        # The maximum bigint and the double 2^63 round-trip to each other, even though they differ by one.
        if LongType() in (source, target) and {source, target} & {
            FloatType(),
            DoubleType(),
        }:
            is_lossless &= value.try_cast("bigint") != _MAX_LONG
        return F.when(is_lossless, cast_value)
    is_string_cast = any(
        isinstance(data_type, StringType) for data_type in (source, target)
    )
    is_date_to_timestamp = isinstance(source, DateType) and isinstance(
        target, TimestampNTZType
    )
    is_castable = is_date_to_timestamp or (
        is_string_cast
        and isinstance(source, AtomicType)
        and isinstance(target, AtomicType)
    )
    return value.try_cast(target) if is_castable else F.lit(None).cast(target)
