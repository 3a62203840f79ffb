"""Strict JSON parsing, line splitting and partition value encoding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    element_at,
    explode,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    split,
    substring_index,
    translate,
    try_parse_json,
    try_variant_get,
    url_decode,
    url_encode,
    variant_get,
    when,
    xxhash64,
)

# Newline escape sequences. The prefix is a Unicode noncharacter reserved for internal use, so normal text is unaffected.
_LINE_ESCAPES = {"\ufdd0": "\ufdd0e", "\n": "\ufdd0n", "\r": "\ufdd0r"}


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression only once per row.

    Predicate pushdown inlines a projected expression at every reference in the filter. Wrapping the expression
    in a generator prevents this.
    """
    return explode(array(expr))


def split_lines(text: Column | str) -> Column:
    """Split text into lines on LF or CRLF. A trailing newline does not produce an extra empty line."""
    lines = split(text, r"\r?\n")
    return F.slice(lines, 1, size(lines) - (element_at(lines, -1) == "").cast("int"))


def escape_newlines(text: Column) -> Column:
    for character, escape in _LINE_ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    return text


def with_line_breaks(text: Column) -> Column:
    """Restore the line breaks escaped by :func:`escape_newlines`."""
    for character, escape in reversed(_LINE_ESCAPES.items()):
        text = replace(text, lit(escape), lit(character))
    return text


def with_json_object(df: DataFrame, col_name: str, text: Column) -> DataFrame:
    """Parse ``text`` into the variant column ``col_name``, which is null unless the text is exactly one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is wrapped in an
    array with its own hash appended as a sentinel. The hash is the second element only if nothing follows the object.
    """
    sentinel = xxhash64(text)
    wrapped_json = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    is_single_value = try_variant_get(col_name, "$[1]", "bigint") == sentinel
    parsed_df = df.withColumn(
        col_name, evaluate_once(when(text.rlike(r"\A\s*\{"), wrapped_json))
    )
    return parsed_df.withColumn(
        col_name,
        evaluate_once(when(is_single_value, variant_get(col_name, "$[0]", "variant"))),
    )


def get_json_field(
    value: Column | str, field_name: str, data_type: str = "variant"
) -> Column:
    """Extract a JSON field by exact name. Return null if it is missing or the value is not an object."""
    return try_variant_get(value, f"$.{field_name}", data_type)


def json_type_name(value: Column) -> Column:
    """Return a variant's SQL type name, such as ``STRING`` or ``BIGINT``, or ``VOID`` if it is null or missing."""
    return coalesce(schema_of_variant(value), lit("VOID"))


def is_json_number(value: Column) -> Column:
    return substring_index(json_type_name(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null. Numbers are not coerced."""
    return when(json_type_name(value) == "STRING", value.try_cast("string"))


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number or a NaN or Infinity string, otherwise return null."""
    is_numeric = is_json_number(value) | json_string(value).isin(
        "NaN", "Infinity", "-Infinity"
    )
    return when(is_numeric, value.try_cast("double"))


def encode_partition_value(value: Column | str) -> Column:
    """Reversibly encode a string as an ASCII directory name: ``ABC`` is unchanged, ``X:A/B`` becomes ``X~3AA~2FB``.

    Spark's built-in escaping turns empty strings into null, and its handling of non-ASCII characters is locale-dependent.
    """
    encoded = regexp_replace(
        regexp_replace(url_encode(value), r"\*", "%2A"), r"\A_", "%5F"
    )
    escaped = translate(encoded, "%", "~")
    return when(escaped == "", "~").otherwise(escaped)


def decode_partition_value(encoded: Column) -> Column:
    return when(encoded == "~", "").otherwise(url_decode(translate(encoded, "~", "%")))
