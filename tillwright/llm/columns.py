"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.sql import unique_column_name

# Zero-based, half-open ranges within a text, sorted and disjoint.
SPANS_TYPE = "array<struct<start: int, stop: int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def empty_if_null(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Prepare text for character-level processing: replace null with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(empty_if_null(text))


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Cast text to binary, treating null as empty."""
    return empty_if_null(text).cast("binary")


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(empty_if_null(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove the byte ranges in `spans` (a `SPANS_TYPE` column) from binary data."""

    def get_retained_segments(content: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["stop"])
        stops = F.concat(spans["start"], F.array(F.length(content)))
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: F.substring(content, start + 1, stop - start).cast(
                "string"
            ),
        )

    return F.when(
        F.size(spans) > 0,
        F.array_join(let(data, get_retained_segments), "").cast("binary"),
    ).otherwise(data)


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of the spans in a `SPANS_TYPE` column."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct once per row."""
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
