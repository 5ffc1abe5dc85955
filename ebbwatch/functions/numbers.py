"""Arithmetic expressions that return the same result with ANSI mode on or off."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    exp,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Compute exact integer division by a positive divisor, rounding towards negative infinity."""
    truncated = call_function("div", dividend, lit(divisor))
    return truncated - (dividend % divisor < 0).cast("int")


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Compute exact integer division by a positive divisor, rounding towards positive infinity."""
    return -floor_div(-dividend, divisor)


def ratio_or_zero(dividend: Column, divisor: Column) -> Column:
    return coalesce(try_divide(dividend, divisor), lit(0.0))


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows matching the condition, returning 0 if none match."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce(F.sum(when(condition, amount)), lit(0))


def sum_columns(terms: Iterable[Column]) -> Column:
    """Add columns pairwise to keep the expression tree shallow, even for many columns."""
    terms = list(terms)
    if len(terms) <= 1:
        return terms[0] if terms else lit(0.0)
    middle = len(terms) // 2
    return sum_columns(terms[:middle]) + sum_columns(terms[middle:])


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def category_code(value: Column, categories: Sequence[str]) -> Column:
    """Encode a value as its category index. Unknown and null values map to ``len(categories)``."""
    matches = [
        when(value == category, code) for code, category in enumerate(categories)
    ]
    return coalesce(*matches, lit(len(categories)))


def seeded_uniform(key: Column, seed: int, purpose: str) -> Column:
    """Hash a key and seed to a uniform value in [0, 1), independently for each ``purpose``."""
    key_hash = xxhash64(lit(f"{purpose}:{seed}"), key)
    return shiftrightunsigned(key_hash, 11) / float(2**53)
