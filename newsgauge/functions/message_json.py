"""Serialize and deserialize the JSON object in a record's binary ``value`` column.

``from_json`` alone is too lenient for a topic with untrusted producers: it ignores trailing
content, repairs invalid UTF-8, parses a quoted ``"NaN"`` as a number and reformats numbers read as
strings. These expressions handle those cases while still parsing a typical message only once.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    from_json,
    get,
    is_valid_utf8,
    lit,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    substring,
    to_json,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructField

from newsgauge.functions.lookup import bind
from newsgauge.schemas import LONG, MESSAGE, STRING, schema

# Non-string message fields, with patterns for the unquoted JSON literals that each accepts.
_ACCEPTED_LITERALS = {
    "upvotes": r"^-?\d+$",
    "created_utc": "^[^tf]",
    "is_self": "^[tf]",
}
_TEXT_FIELDS = [name for name in MESSAGE.names if name not in _ACCEPTED_LITERALS]

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_LITERAL = r"(?:-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|NaN|-?Infinity|true|false)(?!\s*:)"
_UP_TO_NEXT_LITERAL = rf'\G((?:{_STRING}|(?!{_LITERAL})[^"])*+)({_LITERAL})'
# First character of a string the parser may have serialized from a number or a value containing one.
_MAY_BE_REFORMATTED = r'[-\d"{\[]'


def encode_message() -> Column:
    """Serialize the nine message columns as a UTF-8 JSON object, including null fields."""
    json_text = to_json(struct(*MESSAGE.names), {"ignoreNullFields": "false"})
    # Spark quotes NaN and infinite values, so consumers would read them as strings.
    unquoted = regexp_replace(json_text, '(,"created_utc":)"([^"]*)"', "$1$2")
    is_quoted = F.abs("created_utc") >= float("inf")
    return when(is_quoted, unquoted).otherwise(json_text).cast("binary")


def decode_text(value: Column) -> Column:
    """Decode bytes to a string, or null if they are not valid UTF-8."""
    return try_validate_utf8(value.cast("string"))


@cache
def decode_message() -> Column:
    """Parse ``value`` into the nine-field message struct; null unless it is one complete JSON object.

    Missing or wrongly typed fields become null without affecting the others. String fields accept
    non-string values as JSON text, preserving the original number formatting.
    """
    json_text = col("value").cast("string")

    def reparse_if_needed(parsed: Column) -> Column:
        first_chars = concat_ws(
            "", *[substring(parsed[name], 1, 1) for name in _TEXT_FIELDS]
        )
        use_fast_path = (
            F.abs(parsed["created_utc"]) < float("inf")
        ) & ~first_chars.rlike(_MAY_BE_REFORMATTED)
        marker = concat(lit("<"), xxhash64("value").cast("string"), lit(">"))
        return when(use_fast_path, parsed).otherwise(
            bind(marker, lambda marker: _parse_per_field(json_text, marker))
        )

    return bind(_parse_strict_object(json_text, MESSAGE), reparse_if_needed)


def parse_marked_fields() -> Column:
    """Parse the top-level fields of ``value`` into a string map; null unless it is one JSON object.

    Parsed as strings, 12 and "12" are indistinguishable, so a marker space is inserted after every
    quote. It is ignored after a closing quote and becomes a prefix after an opening one. Use
    ``strip_markers`` on the map's keys and ``json_type`` on its values.
    """
    marked_json = replace(col("value").cast("string"), lit('"'), lit('" '))
    return _parse_strict_object(marked_json, MapType(STRING, STRING))


def strip_markers(name: Column) -> Column:
    return replace(substr(name, lit(2)), lit('" '), lit('"'))


def json_type(marked_value: Column) -> Column:
    return (
        when(marked_value.isNull(), "null")
        .when(marked_value.startswith(" "), "string")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _parse_strict_object(json_text: Column, data_type: DataType) -> Column:
    """Parse ``json_text`` as ``data_type``; null unless it is exactly one valid object of that type.

    The text is wrapped in an envelope that ends with the record's checksum. The parser reaches
    the checksum only if the object is complete and has no trailing content.
    """
    checksum = xxhash64("value")
    envelope = concat(
        lit('{"items":['),
        json_text,
        lit('],"seal":'),
        checksum.cast("string"),
        lit("}"),
    )
    parsed = from_json(
        envelope,
        schema(items=ArrayType(data_type), seal=LONG, error=STRING),
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "error"},
    )

    def unwrap(result: Column) -> Column:
        is_valid = result["error"].isNull() & (result["seal"] == checksum)
        return when(is_valid & (size(result["items"]) == 1), get(result["items"], 0))

    return when(is_valid_utf8(col("value").cast("string")), bind(parsed, unwrap))


def _parse_per_field(json_text: Column, marker: Column) -> Column:
    """Parse all fields as strings, which fails only on malformed JSON, then cast each separately.

    Numbers and booleans are first quoted and wrapped in a ``marker`` that cannot occur in the
    record. This preserves their formatting and distinguishes them from strings.
    """
    quoted = regexp_replace(
        json_text,
        lit(_UP_TO_NEXT_LITERAL),
        concat(lit('$1"'), marker, lit("$2"), marker, lit('"')),
    )

    def cast_field(raw_value: Column, field: StructField) -> Column:
        if field.name in _TEXT_FIELDS:
            for delimiter in (
                concat(lit('"'), marker),
                concat(marker, lit('"')),
                marker,
            ):
                raw_value = replace(raw_value, delimiter)
            return raw_value
        literal = replace(raw_value, marker)
        matches_type = raw_value.startswith(marker) & literal.rlike(
            _ACCEPTED_LITERALS[field.name]
        )
        return when(matches_type, literal.try_cast(field.dataType))

    def cast_fields(fields: Column) -> Column:
        values = [
            cast_field(fields[field.name], field).alias(field.name) for field in MESSAGE
        ]
        return when(fields.isNotNull(), struct(*values))

    return bind(
        _parse_strict_object(quoted, schema(**dict.fromkeys(MESSAGE.names, STRING))),
        cast_fields,
    )
