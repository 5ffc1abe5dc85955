"""Build the vocabulary of pages used as features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, when

from ebbwatch.functions.names import ascii_lower, page_column_name, remove_whitespace
from ebbwatch.operators.ordering import with_running_totals
from ebbwatch.runtime import collect_bounded
from ebbwatch.schemas import Vocabulary

# Matches Spark's pivot limit. For larger vocabularies, use the long format, ``page_counts_long``.
MAX_PAGES_SETTING = "spark.ebbwatch.maxPageColumns"
DEFAULT_MAX_PAGES = 10_000


def collect_vocabulary(pages: DataFrame) -> Vocabulary:
    """Map each distinct non-null ``page`` value to its column name, in code point order."""
    page_columns = (
        pages.select("page")
        .dropna()
        .distinct()
        .select("page", page_column_name(col("page")))
    )
    limit = int(pages.sparkSession.conf.get(MAX_PAGES_SETTING, str(DEFAULT_MAX_PAGES)))
    description = f"pages to give a column each; the limit is {MAX_PAGES_SETTING}"
    return dict(sorted(collect_bounded(page_columns, limit, description)))


def feature_pages(events: DataFrame) -> Vocabulary:
    """Return the vocabulary of pages in the events, excluding those that leak the label."""
    return collect_vocabulary(events.where(~col("leaks_label")))


def describe_pages(events: DataFrame) -> DataFrame:
    """Return each page's event count, feature index (``slot``) and column name.

    ``clashes`` flags pages that differ from another only in whitespace or ASCII case, which usually
    indicates a typo in a client. ``slot`` is null for pages that leak the label.
    """
    pages = (
        events.where(col("page").isNotNull())
        .groupBy("page", "leaks_label")
        .agg(count("*").alias("events"), lit(1).alias("pages"))
    )
    compact_name = remove_whitespace(col("page"))
    return with_running_totals(pages, ["leaks_label"], ["page"], ["pages"]).select(
        "page",
        "events",
        when(~col("leaks_label"), col("pages_before")).cast("int").alias("slot"),
        compact_name.alias("compact_name"),
        (count("*").over(Window.partitionBy(ascii_lower(compact_name))) > 1).alias(
            "clashes"
        ),
        page_column_name(col("page")).alias("column_name"),
    )
