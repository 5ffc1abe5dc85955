"""Normalization of free-text page names into column names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    map_from_arrays,
    regexp_replace,
    sha2,
    translate,
    try_element_at,
    when,
)

from ebbwatch.schemas import STANDARD_PAGES

UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CAPITALISED_WORDS = r"\A[A-Z][a-z0-9]*(?: [A-Z][a-z0-9]*)*+\z"


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace."""
    return regexp_replace(text, r"\s+", "")


def ascii_lower(text: Column) -> Column:
    return translate(text, UPPER_CASE, UPPER_CASE.lower())


def page_column_name(page: Column) -> Column:
    """Return a safe, unique column name derived only from the page name.

    Names are independent of other pages, so a new page never renames an existing column.
    The standard pages keep their established names, and capitalised words map directly:
    ``Share Song`` becomes ``page_share_song``. Any other spelling, such as ``share song``, gets a
    hash suffix after a double underscore, which never appears in an unsuffixed name.
    """
    slug = btrim(regexp_replace(ascii_lower(page), "[^a-z0-9]+", "_"), lit("_"))
    base_name = concat(lit("page_"), slug)
    name_map = map_from_arrays(
        lit(list(STANDARD_PAGES)), lit(list(STANDARD_PAGES.values()))
    )
    return coalesce(
        try_element_at(name_map, page),
        when(
            page.rlike(CAPITALISED_WORDS) & ~base_name.isin(*STANDARD_PAGES.values()),
            base_name,
        ),
        concat(base_name, lit("__"), sha2(page, 256).substr(1, 16)),
    )
