"""Optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def evaluate_once(*columns: Column) -> Column:
    """Wrap the columns in a generator so they are evaluated once per row.

    During predicate pushdown, Catalyst inlines a column's expression into every reference to it,
    which would parse the same line dozens of times. It does not inline through a generator.
    """
    return inline(array(struct(*columns)))
