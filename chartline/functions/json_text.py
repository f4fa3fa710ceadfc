"""Strict parsing and validation of raw JSON source files, evaluated entirely in the JVM."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    concat,
    forall,
    from_json,
    get,
    get_json_object,
    isnotnull,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from chartline.schemas import DOCUMENT

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_WHITE_SPACE = " \t\r\n"
_START = rf"\A[{_WHITE_SPACE}]*+"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_STARTS_WITH_SCALAR = rf"{_START}(?:true|false|null|{_NUMBER}|{_STRING})"
# Matches the start of a numeric literal that may not round-trip, such as 1e1, 10.50 or -0.
_NON_CANONICAL_NUMBER = r"(?!\d{1,7}\.\d[\s,}])(?:-0|-?\d++[.eE])"
_NON_CANONICAL_NUMBER_FIELD = rf':(?<=["\s]:)\s*+{_NON_CANONICAL_NUMBER}'

_ANY_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Matches an object or array in valid JSON. Java regexes cannot recurse, so unroll 64 levels.
_CONTAINER = reduce(
    lambda inner, _: rf"[\[{{](?:[^\"\[\]{{}}]++|{_ANY_STRING}|{inner})*+[\]}}]",
    range(64),
    "(?!)",
)

_END_MARKER = "end of the enclosed file"
_ENVELOPE = (
    StructType()
    .add("is_object", BooleanType())
    .add("enclosed", ArrayType(ArrayType(DOCUMENT)))
    .add("rejected", StringType())
)


def parse_in_envelope(text: Column) -> Column:
    """Parse JSON with the document schema into an envelope for unwrap_envelope to validate.

    from_json only reports schema mismatches for structs and ignores anything after the first value.
    The input is therefore wrapped in a struct with an end marker that trailing content displaces.
    """
    is_object = _is_object(text)
    envelope = concat(
        when(is_object, '{"is_object":true,"enclosed":[[').otherwise('{"enclosed":['),
        text,
        when(is_object, "]").otherwise(""),
        lit(f',[{{"eventId":"{_END_MARKER}"}}]]}}'),
    )
    options = {**STRICT_JSON, "columnNameOfCorruptRecord": "rejected"}
    return from_json(envelope, _ENVELOPE, options)


def unwrap_envelope(envelope: Column) -> Column:
    """Return the documents if the input was exactly one value matching the schema, else null."""
    documents, trailer = (get(envelope["enclosed"], index) for index in (0, 1))
    is_valid = (
        envelope["rejected"].isNull()
        & array_contains(trailer["eventId"], _END_MARKER)
        & (envelope["is_object"].isNull() | (array_size(documents) == 1))
        & forall(documents, isnotnull)
    )
    return when(is_valid, documents)


def leading_objects(text: Column) -> Column:
    """Return the first value as a JSON string if it is an object or array of objects, else null."""
    objects = from_json(text, ArrayType(StructType()), STRICT_JSON)
    return when(forall(objects, isnotnull), get_json_object(text, "$"))


def starts_with_array_or_scalar(text: Column) -> Column:
    elements = from_json(text, ArrayType(StringType()), STRICT_JSON)
    return elements.isNotNull() | text.rlike(_STARTS_WITH_SCALAR)


def is_blank(text: Column) -> Column:
    return text.rlike(rf"{_START}\z")


def preserve_number_literals(text: Column) -> Column:
    """Quote numbers in string fields that from_json would reformat, such as 1e1 to 10.0.

    Objects and arrays read into a string field are skipped, regardless of the keys they contain.
    """
    key_pattern = (
        rf'(?:{"|".join(sorted(set(_iter_string_fields(DOCUMENT))))})"\s*+:\s*+'
    )
    container_field = f'("{key_pattern}{_CONTAINER})'
    number_field = f'(("){key_pattern})(?={_NON_CANONICAL_NUMBER})({_NUMBER})'
    quoted = regexp_replace(text, f"{container_field}|{number_field}", "$1$2$3$4$3")
    return when(text.rlike(_NON_CANONICAL_NUMBER_FIELD), quoted).otherwise(text)


def leading_object_texts(text: Column) -> Column:
    """Extract the raw text of each object at the start of valid JSON or in its first array.

    Extraction stops early at an object that exceeds the regex nesting limit.
    """
    return regexp_extract_all(text, lit(rf"\G[\s\[,]*+({_CONTAINER})"), 1)


def remove_declared_fields(document: Column) -> Column:
    """Remove the schema's top-level fields from a raw JSON object, leaving the rest unchanged."""
    value = rf"\s*+:\s*+(?:{_CONTAINER}|{_ANY_STRING}|[^\s,}}]++)\s*+,?"
    declared_key = f'"(?:{"|".join(DOCUMENT.names)})"'
    remaining = regexp_replace(
        document, f"{declared_key}{value}|({_ANY_STRING}{value})", "$1"
    )
    return regexp_replace(remaining, r",\s*+}\z", "}")


def replace_fractions(
    text: Column, replacement: str, minus_zero: bool = False
) -> Column:
    """Replace each number that has a fraction or exponent, and also -0 if `minus_zero` is set.

    Use $2 in `replacement` to refer to the matched number.
    """
    integer = r"(?!-0)-?\d++" if minus_zero else r"-?\d++"
    skip_pattern = rf'[^"\d-]++|{_ANY_STRING}|{integer}(?![.eE])'
    pattern = rf"\G((?:{skip_pattern})*+)({_NUMBER})(?![\d.eE])"
    return regexp_replace(text, pattern, f"$1{replacement}")


def json_shape(text: Column) -> Column:
    """Normalize valid JSON by emptying string values and replacing short integers with 0.

    Short integers have at most 18 digits, so they always fit in 64 bits.
    """
    string_value = r'(")(?:[^"\\]++|\\.)*+(")(?!\s*+:)'
    short_integer = r"(?<=[\s:,\[])-?\d{1,18}+(?=[\s,\]}])"
    masked_text = regexp_replace(text, f"{string_value}|({_ANY_STRING})", "$1$2$3")
    skip_pattern = f"{_ANY_STRING}|(?!{short_integer})."
    return regexp_replace(masked_text, rf"(?s)\G((?:{skip_pattern})*+)-?\d++", r"$1\0")


def top_level_fields(text: Column) -> Column:
    """Parse each document in a file into a map of top-level field names to string values."""
    map_type = MapType(StringType(), StringType())
    from_object = array(from_json(text, map_type, STRICT_JSON))
    from_array = from_json(text, ArrayType(map_type), STRICT_JSON)
    return when(_is_object(text), from_object).otherwise(from_array)


def _iter_string_fields(data_type: DataType) -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _iter_string_fields(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            if isinstance(field.dataType, StringType):
                yield field.name
            yield from _iter_string_fields(field.dataType)


def _is_object(text: Column) -> Column:
    return ltrim(text, lit(_WHITE_SPACE)).startswith("{")
