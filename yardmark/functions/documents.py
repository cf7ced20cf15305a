"""Parse provider JSON, in which any field may be missing, null, duplicated or of the wrong type.

Each document is parsed once into a variant, so a type mismatch affects only that field. The field is
read as JSON text with sorted keys where a string is expected, and as null otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# JSON values treated as empty, as Spark serializes them.
EMPTY_VALUES = ("null", "[]", "{}", '""', "0", "0.0", "-0.0", "false")

# ISO-8601 without a time zone, with optional fractional seconds.
_LOCAL_TIME_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?\z"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Variant types accepted for each declared type. Without this check, Spark would coerce "12" to 12.
_ACCEPTED_TYPE_PATTERNS = {
    "int": "^BIGINT",
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
    "boolean": "^BOOLEAN",
}


def allow_repeated_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark exposes this only as a session setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_parsed_json(
    df: DataFrame, json_col: str, output_col: str, schema: str = "variant"
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``, yielding null unless it is a single JSON value matching ``schema``.

    Spark's parsers ignore content after the first value. To detect it, the text is parsed as the first element
    of an array whose second must be the text's hash, a sentinel the input cannot forge by closing the array early.
    The value must fit in one variant (128 MiB); ``parse_single_json_value`` has no such limit.
    """
    allow_repeated_keys(df.sparkSession)
    sentinel = F.xxhash64(json_col).cast("string")
    parsed = F.array(
        F.try_parse_json(
            F.concat(F.lit("["), json_col, F.lit(","), sentinel, F.lit("]"))
        )
    )
    validated = F.filter(
        parsed, lambda pair: F.try_variant_get(pair, "$[1]", "string") == sentinel
    )
    return with_column_computed_once(
        df, output_col, F.try_variant_get(F.get(validated, 0), "$[0]", schema)
    )


def parse_single_json_value(json_col: str, schema: str) -> Column:
    """Parse a single JSON value matching ``schema``, or JSON null, into a one-element array; otherwise return null.

    Input of any size is streamed, and only the parts that ``schema`` declares as variants become variants. Maps
    preserve key order and duplicates. Two sentinel keys derived from the text's hash guard against trailing content.
    """
    start_key, end_key = (
        F.concat(F.lit(marker), F.xxhash64(json_col).cast("string")) for marker in "<>"
    )
    wrapped = F.concat(
        F.lit('{"sealed":{"'),
        start_key,
        F.lit('":['),
        json_col,
        F.lit('],"'),
        end_key,
        F.lit('":[]}}'),
    )
    parsed = F.from_json(
        wrapped,
        f"sealed map<string,array<{schema}>>, fault string",
        _STRICT_JSON_OPTIONS,
    )
    well_formed = F.filter(F.array(parsed), lambda result: F.isnull(result["fault"]))[
        "sealed"
    ]
    validated = F.filter(
        well_formed,
        lambda x: (F.map_keys(x) == F.array(start_key, end_key))
        & (F.array_size(x[start_key]) == 1),
    )
    return F.get(validated, 0)[start_key]


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator, so downstream filters do not each recompute it."""
    return df.withColumn(name, F.explode(F.array(value)))


def get_field(document: Column | str, name: str, data_type: str = "variant") -> Column:
    """Extract an object's field as ``data_type``. A variant result is null for a missing field, but not for JSON null."""
    if data_type in _ACCEPTED_TYPE_PATTERNS:
        return cast_scalar(
            F.try_variant_get(document, f"$.{name}", "variant"), data_type
        )
    return F.try_variant_get(document, f"$.{name}", data_type)


def get_fields(document: Column | str, schema: Mapping[str, str]) -> list[Column]:
    """Extract one typed column for each field in ``schema``."""
    return [
        get_field(document, name, data_type).alias(name)
        for name, data_type in schema.items()
    ]


def cast_scalar(value: Column | str, data_type: str) -> Column:
    """Cast a JSON number or boolean to ``data_type``, returning null on a type mismatch or overflow."""
    return F.when(
        F.schema_of_variant(value).rlike(_ACCEPTED_TYPE_PATTERNS[data_type]),
        F.try_variant_get(value, "$", data_type),
    )


def array_elements(value: Column | str) -> Column:
    """Return an array's elements as variants, or null for any other value."""
    return F.try_variant_get(value, "$", "array<variant>")


def object_entries(value: Column | str) -> Column:
    """Return an object's fields as a map of variants, or null for any other value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def is_object(value: Column | str) -> Column:
    return F.isnotnull(F.try_variant_get(value, "$", "struct<>"))


def is_array(value: Column | str) -> Column:
    return F.isnotnull(F.try_variant_get(value, "$", "array<struct<>>"))


def size(value: Column | str) -> Column:
    """Return the number of array elements or object keys, or null for any other value."""
    return F.coalesce(
        F.array_size(F.try_variant_get(value, "$", "array<struct<>>")),
        F.array_size(F.map_keys(F.try_variant_get(value, "$", "map<string,struct<>>"))),
    )


def is_empty(value: Column | str) -> Column:
    """Check whether a value is missing, null, ``[]``, ``{}``, ``""``, zero or false."""
    return F.coalesce(
        size(value) == 0, F.to_json(value).isin(*EMPTY_VALUES), F.lit(True)
    )


def parse_local_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp without a time zone, returning null for any other format."""
    return F.when(text.rlike(_LOCAL_TIME_PATTERN), text.try_cast("timestamp_ntz"))
