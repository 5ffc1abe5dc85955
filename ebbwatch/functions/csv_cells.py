"""Single-line encoding of CSV cells, which keeps files splittable across tasks.

Quoting follows RFC 4180. Line breaks are escaped as a Unicode noncharacter followed by a letter.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'
ESCAPES = {"\uffff": "\uffffe", "\n": "\uffffn", "\r": "\uffffr"}
# Decodes to the empty string, so it can disambiguate two cells with the same text.
EMPTY_ESCAPE = "\uffff_"


def escape_newlines(text: Column) -> Column:
    for raw, escaped in ESCAPES.items():
        text = replace(text, lit(raw), lit(escaped))
    return text


def decode_cell(cell: Column) -> Column:
    """Unquote and unescape a cell. Quotes are literal unless they enclose the whole cell."""
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    text = when(cell.rlike(rf"\A{QUOTED_CELL_PATTERN}\z"), unquoted).otherwise(cell)
    for raw, escaped in reversed((ESCAPES | {"": EMPTY_ESCAPE}).items()):
        text = replace(text, lit(escaped), lit(raw))
    return text


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells, preserving their quotes."""
    cells = regexp_extract_all(
        concat(line, lit(",")), lit(f"({QUOTED_CELL_PATTERN}|[^,]*+),")
    )
    return when(line.contains('"'), cells).otherwise(split(line, ","))
