"""Parse arbitrary JSON documents inside the JVM without failing the job on malformed input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.session import build_with_conf

_PLAIN_INTEGER_PATTERN = r"\A-?[1-9][0-9]*\z"
_JSON_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"


def with_parsed_json(
    df: DataFrame, column: str, output_col: str, extract: Callable[[Column], Column]
) -> DataFrame:
    """Parse ``column`` as a variant and add the result of ``extract`` as ``output_col``.

    The variant is null unless the text is exactly one valid JSON value. For duplicate keys, the last value is kept.
    """
    # Spark stops parsing after the first value and ignores trailing content. To detect this, wrap the text in an
    # array with its own hash as a sentinel: the hash is at index 1 only if the text is a single, complete value.
    sentinel = F.xxhash64(column)
    wrapped = F.concat(
        F.lit("["), F.col(column), F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_single_value = F.try_variant_get("_wrapped", "$[1]", "bigint") == sentinel

    def parse() -> DataFrame:
        return (
            df.withColumn("_wrapped", F.try_parse_json(wrapped))
            .withColumn(
                "_document",
                F.when(
                    is_single_value, F.try_variant_get("_wrapped", "$[0]", "variant")
                ),
            )
            .select(*df.columns, extract(F.col("_document")).alias(output_col))
        )

    return build_with_conf(
        df.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true", parse
    )


def is_object(document: Column) -> Column:
    """Return whether a variant is a JSON object."""
    return F.try_variant_get(document, "$", "struct<_: boolean>").isNotNull()


def parse_json_number(text: Column) -> Column:
    """Parse the text of a JSON number or numeric string as a double; return null for anything else."""
    return F.when(text.rlike(_JSON_NUMBER_PATTERN), text.try_cast("double"))


def parse_json_integer(text: Column) -> Column:
    """Parse an integer-valued JSON number, such as 7, 7.0 or "7"; return null for anything else."""
    # Check the digits directly, since a double would round 7.00000000000000000001 to an integer.
    int_part, fraction, exponent = (
        F.regexp_extract(text, _JSON_NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    num_digits = F.length(F.rtrim(F.concat(int_part, fraction), F.lit("0")))
    num_int_digits = F.length(int_part) + F.coalesce(
        exponent.try_cast("double"), F.lit(0)
    )
    is_integer = text.rlike(_PLAIN_INTEGER_PATTERN) | (
        (int_part != "") & (num_digits <= F.greatest(num_int_digits, F.lit(0)))
    )
    return F.when(is_integer, text.try_cast("decimal(38, 0)"))


def with_json_number(
    df: DataFrame, column: str, path: str, output_col: str
) -> DataFrame:
    """Add the number at a JSON path such as ``$.a.b[0]`` as ``output_col``, or null if missing or non-numeric."""
    return with_parsed_json(
        df,
        column,
        output_col,
        lambda document: parse_json_number(F.try_variant_get(document, path, "string")),
    )
