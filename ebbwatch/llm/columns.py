"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    make_valid_utf8,
    regexp_count,
)

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def word_count(text: Column | str) -> Column:
    return regexp_count(sanitise_text(text), lit(WORD)).cast("long")


def num_splits(total_size: Column, split_size: int) -> Column:
    """Return the number of splits needed to cover ``total_size``, with a minimum of 1."""
    return greatest(ceil(total_size / split_size), lit(1)).cast("int")


class AliasedTable:
    """An input DataFrame with its columns aliased to avoid collisions with intermediate columns."""

    def __init__(self, table: DataFrame):
        self._names = {
            f"carried_{index}": name for index, name in enumerate(table.columns)
        }
        self.columns = list(self._names)
        self.rows = table.toDF(*self.columns)

    def __getitem__(self, name: str) -> Column:
        matches = [
            alias
            for alias, original in self._names.items()
            if original.lower() == name.lower()
        ]
        if not matches:
            raise ValueError(f"no column {name!r} among {list(self._names.values())}")
        return col(matches[0])

    def restore(self, rows: DataFrame, *output_columns: str) -> DataFrame:
        """Select the remaining input columns under their original names, then ``output_columns``.

        An output column replaces any input column with the same name.
        """
        restored_columns = [
            col(alias).alias(name)
            for alias, name in self._names.items()
            if alias in rows.columns and name.lower() not in output_columns
        ]
        return rows.select(*restored_columns, *output_columns)
