"""Strictly typed JSON access using VARIANT.

`from_json` coerces the number 7 to the string "7" and rejects an entire array if one element is invalid.
These helpers return null for a value of the wrong type without affecting other values.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Generated randomly per process so that input data cannot spoof the marker.
_END_MARKER = uuid.uuid4().hex


def allow_duplicate_json_keys(df: DataFrame) -> DataFrame:
    """Allow duplicate JSON keys, keeping the last value. Call this before `parse_wrapped_json`.

    Spark only exposes this as a session config. It is the only config that operators set, because it affects results.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parse_wrapped_json(text: Column | str) -> Column:
    """Parse a JSON string into the wrapped VARIANT that `unwrap_json_object` expects.

    The parser stops after the first value. Wrapping the input in an array, followed by an
    end marker, makes it reject trailing content.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARKER}"]')))


def unwrap_json_object(wrapped: Column | str) -> Column:
    """Return the parsed object's fields as a map, or null if the input was not a single valid JSON object."""
    has_end_marker = F.try_variant_get(wrapped, "$[1]", "string") == _END_MARKER
    return F.when(
        has_end_marker, F.try_variant_get(wrapped, "$[0]", "map<string,variant>")
    )


def get_json_field(value: Column, name: str) -> Column:
    """Return a field of a JSON object, or null if the field is missing or the value is not an object."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def is_json_null(value: Column) -> Column:
    """Check whether a value is SQL NULL or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def cast_json_value(value: Column, data_type: str) -> Column:
    """Cast a JSON string to `string`, an integer to `int` or `bigint`, or a number to a decimal; else return null."""
    variant_type = F.schema_of_variant(value)
    if data_type == "string":
        is_compatible = variant_type == "STRING"
    elif data_type in ("int", "bigint"):
        is_compatible = variant_type == "BIGINT"
    else:
        is_compatible = F.substring_index(variant_type, "(", 1).isin(
            "BIGINT", "DECIMAL", "DOUBLE"
        )
    return F.when(is_compatible, value.try_cast(data_type))
