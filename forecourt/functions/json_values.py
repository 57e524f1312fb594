"""Strict JSON parsing, and conversion of Python literals to JSON."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    concat,
    conv,
    format_string,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    shiftright,
    substr,
    transform,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType, VariantType

from forecourt.schemas import TEXT, table

# Variant fields preserve the JSON type for `has_type`, whereas string fields coerce every value to a string.
ANY = VariantType()

# Tokenizer patterns. A Python literal is split into quoted strings and the text between them; each string is then
# split into escape sequences and plain text.
STRING_TOKEN_PATTERN = r"""(?s)'(?:[^'\\]++|\\.?)*+'?|"(?:[^"\\]++|\\.?)*+"?|[^'"]++"""
CODE_POINT_ESCAPE_PATTERN = r"\\(?:x\p{XDigit}{2}|U00(?:0\p{XDigit}|10)\p{XDigit}{4})"
ESCAPE_TOKEN_PATTERN = rf"(?s){CODE_POINT_ESCAPE_PATTERN}|\\.?|[^\\]++"
PYTHON_CONSTANTS = {"None": "null", "True": "true", "False": "false"}


def parse_object(
    text: Column, schema: StructType, single_quotes: bool = False
) -> Column:
    """Parse a string containing exactly one JSON object that matches the schema. Return null for any other input.

    Unknown keys are ignored, and duplicate keys keep their last value. Spark stops reading after the first value,
    so the input is wrapped in an array between two sentinel objects to detect trailing content. The sentinels
    contain the input's hash, so the input cannot forge them.
    """
    tag = xxhash64(text).cast("string")
    wrapped = concat(
        lit('{"list":[{"_seal":'),
        tag,
        lit("},"),
        text,
        lit(',{"_seal":'),
        tag,
        lit("}]}"),
    )
    options = {
        "columnNameOfCorruptRecord": "malformed",
        "allowNonNumericNumbers": "false",
        "allowSingleQuotes": str(single_quotes).lower(),
    }

    def unwrap(parsed: Column) -> Column:
        first, value, last = (get(parsed["list"], index) for index in range(3))
        is_valid = (
            (array_size(parsed["list"]) == 3)
            & (first["_seal"] == tag)
            & (last["_seal"] == tag)
        )
        return when(parsed["malformed"].isNull() & is_valid, value)

    wrapper_schema = table(list=ArrayType(table(schema, _seal=TEXT)), malformed=TEXT)
    return transform(array(from_json(wrapped, wrapper_schema, options)), unwrap)[0]


def has_type(value: Column, *types: str) -> Column:
    """Check whether a variant (`ANY`) field is missing, null, or of one of the given types, e.g. `ARRAY<STRING>`."""
    return value.isNull() | schema_of_variant(value).isin("VOID", *types)


def as_type(value: Column, data_type: str) -> Column:
    """Cast a variant (`ANY`) field to `data_type`, returning null if the cast fails."""
    return try_variant_get(value, "$", data_type)


def python_to_json(text: Column) -> Column:
    r"""Convert `None`, `True` and `False` outside strings, and `\x` and `\U` escapes inside them, to JSON syntax.

    Everything else, including quotes, is left unchanged. Nothing is evaluated or inferred.
    """

    def tokenize(source: Column, pattern: str) -> Column:
        return regexp_extract_all(source, lit(pattern), 0)

    def convert_escape(token: Column) -> Column:
        code_point = conv(substr(token, lit(3)), 16, 10).cast("int")
        surrogates = format_string(
            r"\u%04x\u%04x",
            0xD7C0 + shiftright(code_point, 10),
            0xDC00 + code_point % 1024,
        )
        json_escape = when(code_point > 0xFFFF, surrogates).otherwise(
            format_string(r"\u%04x", code_point)
        )
        return when(token.rlike(CODE_POINT_ESCAPE_PATTERN), json_escape).otherwise(
            token
        )

    def convert_token(token: Column) -> Column:
        unquoted = token
        for python_literal, json_literal in PYTHON_CONSTANTS.items():
            unquoted = regexp_replace(unquoted, rf"\b{python_literal}\b", json_literal)
        quoted = array_join(
            transform(tokenize(token, ESCAPE_TOKEN_PATTERN), convert_escape), ""
        )
        return when(token.rlike("^['\"]"), quoted).otherwise(unquoted)

    return array_join(
        transform(tokenize(text, STRING_TOKEN_PATTERN), convert_token), ""
    )
