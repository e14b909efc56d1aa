"""Strict JSON parsing and validation on top of Spark's permissive ``from_json``.

Accepts standard JSON plus unquoted ``NaN``, which Python producers write for a missing
number.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    create_map,
    from_json,
    greatest,
    lit,
    map_entries,
    regexp_replace,
    split,
    struct,
    substr,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

CORRUPT_RECORD_COLUMN = "_misfit"

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}
_JSON_WHITE_SPACE = " \t\r\n"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_PREFIX = "s"

# Matches strings that Spark may have coerced from a number, an array or an object.
_NOT_A_STRING = r'\A(?:[\[{"]|[-\d.E]++\z)'

# Strings are encoded as "|text" and numbers as "1.50|". _QUOTED decodes a single string, a single
# number, or every number and string nested in an array or object.
_STRING_OR_NUMBER = rf"{_STRING_LITERAL}|(NaN|-?\d[-+.\deE]*+)"
_QUOTED = r'(?s)\A\|(.*)|\A([^"|]+)\|\z|"([^"|]+)\|"|(")\|((?:[^"\\]++|\\.)*+")'

# After prefix_json_strings, a value's first character identifies its type. Spark quotes NaN.
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_PREFIX: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    '"': "nan",
}


def parse_json(text: Column, schema: DataType | str) -> Column:
    """Parse JSON with an explicit schema. Non-string values in string fields are kept as JSON."""
    return from_json(text, schema, _JSON_OPTIONS)


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object, adding a ``CORRUPT_RECORD_COLUMN`` field set on syntax or type errors."""
    return parse_json(
        text, StructType([*schema, StructField(CORRUPT_RECORD_COLUMN, StringType())])
    )


def parse_raw_fields(
    text: Column, parsed: Column, field_names: Sequence[str]
) -> Column:
    """Parse fields for ``get_raw_field``; return null if ``parsed`` clearly holds only strings.

    Spark converts a number in a string field via a double, which loses digits and quotes NaN.
    The rare records that may be affected are reparsed with every number encoded as a string.
    """
    needs_reparse = greatest(
        lit(False), *(parsed[name].rlike(_NOT_A_STRING) for name in field_names)
    )
    quoted_json = regexp_replace(text, _STRING_OR_NUMBER, '"$2|$1"')
    return when(
        needs_reparse,
        parse_json(quoted_json, ", ".join(f"`|{name}` string" for name in field_names)),
    )


def get_raw_field(raw_fields: Column, name: str) -> Column:
    """Extract a field from ``parse_raw_fields``: strings unquoted, other values as compact JSON."""
    return regexp_replace(raw_fields[f"|{name}"], _QUOTED, "$1$2$3$4$5")


def serialize_json(value: Column) -> Column:
    """Serialize a struct to single-line JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null or contains only spaces, tabs and line breaks."""
    return text.isNull() | ~text.rlike(f"[^{_JSON_WHITE_SPACE}]")


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value. Never returns null.

    Spark ignores trailing content after the first value. To detect it, the text is parsed as the
    first element of an array, followed by its own hash as a sentinel. The sentinel is the second
    and last element only if there is no trailing content.
    """
    sentinel = xxhash64(text).cast("string")
    values = parse_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")), "array<string>"
    )
    return F.slice(values, 2, 2).eqNullSafe(array(sentinel)) & ~_has_bare_infinity(text)


def is_json_object(text: Column, parsed: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object, given its ``parse_json_object`` result.

    Nearly every message takes the fast path: it parses without errors and ends at its first
    closing brace. Only the remaining messages are reparsed.
    """
    is_parsed = parsed.isNotNull() & parsed[CORRUPT_RECORD_COLUMN].isNull()
    is_flat = text.endswith("}") & (array_size(split(text, r"\}", 3)) == 2)
    starts_with_brace = text.rlike(rf"\A[{_JSON_WHITE_SPACE}]*+\{{")
    return (
        when(is_parsed & is_flat, ~_has_bare_infinity(text))
        .when(starts_with_brace, is_json(text))
        .otherwise(False)
    )


def _has_bare_infinity(text: Column) -> Column:
    """Detect unquoted ``Infinity`` or ``INF``, which Spark also accepts when NaN is allowed."""
    has_infinity_text = text.contains("Infinity") | text.contains("INF")
    return has_infinity_text & regexp_replace(text, _STRING_LITERAL, "").contains("I")


def prefix_json_strings(text: Column) -> Column:
    """Prefix every key and string in valid JSON so that ``"1"`` and ``1`` differ after parsing."""
    return regexp_replace(text, _STRING_LITERAL, f'"{_STRING_PREFIX}$1"')


def infer_json_type(value: Column) -> Column:
    """Infer the JSON type of a value parsed as a string from ``prefix_json_strings`` output."""
    type_map = create_map(
        *(lit(x) for pair in _TYPE_BY_FIRST_CHARACTER.items() for x in pair)
    )
    return when(value.isNull(), "null").otherwise(
        coalesce(try_element_at(type_map, substring(value, 1, 1)), lit("number"))
    )


def member_types(text: Column) -> Column:
    """Return a JSON object's top-level fields in order, as an array of ``(name, type)`` structs."""
    entries = map_entries(parse_json(prefix_json_strings(text), "map<string,string>"))
    return transform(
        entries,
        lambda entry: struct(
            substr(entry["key"], lit(len(_STRING_PREFIX) + 1)).alias("name"),
            infer_json_type(entry["value"]).alias("type"),
        ),
    )


def parse_json_array(text: Column, field: str, schema: StructType) -> Column:
    """Parse the array in ``field`` element by element; non-object elements become null.

    If the array were parsed as a whole, one element of the wrong type would make all of it null.
    The fields of ``schema`` are strings, and an unquoted NaN is read as the string ``NaN``.
    """
    prefixed_field = _STRING_PREFIX + field
    nan_as_text = regexp_replace(text, f"{_STRING_LITERAL}|(NaN)", '"$1$2"')
    elements = parse_json(nan_as_text, f"`{field}` array<string>")[field]
    prefixed_elements = parse_json(
        prefix_json_strings(text), f"`{prefixed_field}` array<string>"
    )[prefixed_field]
    return zip_with(
        elements,
        prefixed_elements,
        lambda element, prefixed: when(
            prefixed.startswith("{"), parse_json(element, schema)
        ),
    )
