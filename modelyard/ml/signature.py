"""Model input signatures and schema validation for scoring.

Validation depends only on the schema, so it runs before any rows are read and gives the same result for every
file with that schema.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    ShortType,
    StructField,
    StructType,
)

# Number of bits, excluding the sign, that each type has for representing integers exactly.
_PRECISION_BITS = {
    ByteType: 7,
    ShortType: 15,
    IntegerType: 31,
    LongType: 63,
    FloatType: 24,
    DoubleType: 53,
}


class SignatureViolation(NamedTuple):
    """An input column that has an incompatible type, or is missing if ``found_type`` is None."""

    column_name: str
    found_type: str | None
    expected_type: str

    def __str__(self) -> str:
        return f"{self.column_name} is {self.found_type or 'missing'}, but must be {self.expected_type}"


class SignatureError(ValueError):
    """Raised when a DataFrame's schema doesn't match a model's signature."""


def is_lossless_cast(target: DataType, source: DataType) -> bool:
    """Return whether ``source`` casts to ``target`` without loss. Strings and booleans never count as numeric."""
    match source, target:
        case NullType(), _:
            return True
        case ArrayType(), ArrayType():
            return is_lossless_cast(target.elementType, source.elementType)
        case IntegralType(), IntegralType() | FloatType() | DoubleType():
            return _PRECISION_BITS[type(source)] <= _PRECISION_BITS[type(target)]
        case IntegralType(), DecimalType():
            return 2 ** _PRECISION_BITS[type(source)] < 10 ** (
                target.precision - target.scale
            )
        case DecimalType(), IntegralType() | FloatType() | DoubleType():
            return (
                source.scale == 0
                and 10**source.precision <= 2 ** _PRECISION_BITS[type(target)]
            )
        case DecimalType(), DecimalType():
            return (
                source.scale <= target.scale
                and source.precision - source.scale <= target.precision - target.scale
            )
    return source == target or (source, target) == (FloatType(), DoubleType())


@dataclass(frozen=True)
class Signature:
    """A model's required input columns, as DDL. Columns match by exact name; order and extra columns are ignored."""

    ddl: str

    @property
    def inputs(self) -> dict[str, DataType]:
        return {field.name: field.dataType for field in StructType.fromDDL(self.ddl)}

    def faults(self, schema: StructType) -> list[SignatureViolation]:
        """Return the schema's signature violations, sorted by column name."""
        actual_types = {field.name: field.dataType for field in schema}
        return [
            SignatureViolation(
                name,
                actual_types[name].simpleString() if name in actual_types else None,
                expected_type.simpleString(),
            )
            for name, expected_type in sorted(self.inputs.items())
            if name not in actual_types
            or not is_lossless_cast(expected_type, actual_types[name])
        ]

    def enforce(self, df: DataFrame) -> DataFrame:
        """Validate the schema and upcast the input columns to the signature's types, leaving other columns unchanged.

        ``DataFrame.to`` alone would also fill a missing input with nulls and truncate doubles to integers.
        """
        if violations := self.faults(df.schema):
            raise SignatureError(
                f"The rows don't fit the model: {'; '.join(map(str, violations))}."
            )
        target_fields = {
            name: StructField(name, data_type)
            for name, data_type in self.inputs.items()
        }
        return df.to(
            StructType([target_fields.get(field.name, field) for field in df.schema])
        )
