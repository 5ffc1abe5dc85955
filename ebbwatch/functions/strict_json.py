"""Strict JSON object parsing on top of ``from_json``.

Spark's parser is lenient in two ways that matter when validating a log: it reads ``7`` and ``"7"``
into the same string, and it ignores trailing content after the first value on a line. Two cheap
preprocessing steps fix both problems and keep the work in the JVM:

* A space is inserted after every quote. After a closing quote it is just whitespace. After an
  opening quote it tags the string, so a parsed *token* starts with a space if and only if it was a
  JSON string.
* The line is wrapped in an array and followed by an untagged end marker, which is parsed as the
  second element only if the line was exactly one object.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, replace, substr, when

STRING_TAG = " "
END_MARKER = "end"
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_fields(line: Column, names: Iterable[str]) -> Column:
    """Parse only the named top-level fields. Read the result with ``get_single_object``."""
    fields = ", ".join(f"`{STRING_TAG}{name}`: string" for name in names)
    return _parse(line, f"struct<{fields}, `{END_MARKER}`: string>")


def parse_entries(line: Column) -> Column:
    """Parse all top-level fields into a token map. Read the result with ``get_single_object``."""
    return _parse(line, "map<string, string>")


def _parse(line: Column, object_type: str) -> Column:
    # Rewrite escaped backslashes and quotes as Unicode escapes first, so every remaining quote
    # delimits a string.
    escaped = line
    for char in ("\\", '"'):
        escaped = replace(escaped, lit(f"\\{char}"), lit(f"\\u{ord(char):04x}"))
    line = when(line.contains("\\"), escaped).otherwise(line)
    tagged = replace(line, lit('"'), lit(f'"{STRING_TAG}'))
    document = concat(
        lit('{"items": ['), tagged, lit(f', {{"{END_MARKER}": "{END_MARKER}"}}]}}')
    )
    return from_json(
        document, f"items array<{object_type}>, damage string", JSON_OPTIONS
    )


def get_single_object(parsed: Column) -> Column:
    """Return the parsed object, or null if the line was not exactly one JSON object."""
    items = parsed["items"]
    return when(
        parsed["damage"].isNull() & get(items, 1)[END_MARKER].isNotNull(), get(items, 0)
    )


def field_token(fields: Column, name: str) -> Column:
    """Return a field's token, or null if the field is missing or null."""
    return fields[STRING_TAG + name]


def is_string(token: Column) -> Column:
    return token.startswith(STRING_TAG)


def is_integer(token: Column) -> Column:
    return token.rlike(r"\A-?[0-9]+\z")


def strip_tag(token: Column) -> Column:
    """Remove the leading tag from a string token or field name."""
    return substr(token, lit(len(STRING_TAG) + 1))


def token_kind(token: Column) -> Column:
    """Classify a token as null, string, array, object, boolean, integer or decimal."""
    return (
        when(token.isNull(), "null")
        .when(is_string(token), "string")
        .when(token.startswith("["), "array")
        .when(token.startswith("{"), "object")
        .when(token.isin("true", "false"), "boolean")
        .when(is_integer(token), "integer")
        .otherwise("decimal")
    )
