"""Feature CSV files without a schema sidecar, whose page columns may differ in order and number.

Spark's CSV reader applies one header to all files by position, which would silently misalign page
columns. These files are therefore read as text, and each line is joined to the header of its own
file. IDs and page names may be quoted, but no cell spans lines, so large files remain splittable
across tasks.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    transform,
    trim,
    when,
)

from ebbwatch.functions.csv_cells import QUOTED_CELL_PATTERN, decode_cell, split_cells
from ebbwatch.operators.features import FeatureTable
from ebbwatch.operators.skew import lookup_join
from ebbwatch.operators.vocabulary import collect_vocabulary
from ebbwatch.runtime import materialize
from ebbwatch.schemas import PROFILE_FEATURES
from ebbwatch.sources.feature_tables import CSV_HEADER, HEADER_START

NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
ID_AND_LABEL_PATTERN = rf"\A(?>{QUOTED_CELL_PATTERN},|[^,]*+,)[01](?=,)"
DATA_ROW_PATTERN = rf"{ID_AND_LABEL_PATTERN}(?:,(?:{NUMBER_PATTERN})?+)*+\z"


class FeatureFiles(NamedTuple):
    """Valid rows as a feature table, and rejected rows as ``file``, ``line`` and ``reason``."""

    table: FeatureTable
    rejected: DataFrame


def read_feature_files(spark: SparkSession, path: str) -> FeatureFiles:
    """Read and validate a file, or all files under a directory.

    The table has a column for every page in any valid header. Empty cells are null, and pages
    missing from a file default to 0. Duplicate lines and duplicate users are kept.
    """
    lines = materialize(_read_classified_lines(spark, path), "csv-lines")
    headers = materialize(_extract_headers(lines), "csv-headers")
    pages = collect_vocabulary(headers.select(explode("pages").alias("page")))

    def get_page_position(page: Column) -> Column:
        position = array_position("pages", page)
        return (
            when(position > 0, position + len(CSV_HEADER) - 1).otherwise(-1).cast("int")
        )

    positions = concat(
        lit([list(CSV_HEADER).index(name) for name in PROFILE_FEATURES]),
        transform(lit(list(pages)).cast("array<string>"), get_page_position),
    )
    layouts = headers.select("file", "header_no", "width", positions.alias("positions"))

    line_error = col("fault")
    reason = (
        when(col("width").isNull(), "file without a valid header")
        .when(line_error.isin("repeated header", "blank line"), line_error)
        .when(col("cell_count") != col("width"), "wrong number of cells")
        .otherwise(line_error)
    )
    validated = lookup_join(lines, layouts, ["file"], "left").withColumns(
        {"reason": reason, "cells": split_cells(col("line"))}
    )
    feature_names = [*PROFILE_FEATURES, *pages.values()]
    valid_rows = validated.where(col("reason").isNull()).select(
        decode_cell(get("cells", 0)).alias("user_id"),
        get("cells", 1).try_cast("int").alias("churn"),
        *[_parse_feature_value(i).alias(name) for i, name in enumerate(feature_names)],
    )
    is_header = coalesce(col("line_no") == col("header_no"), lit(False))
    rejected = validated.where(col("reason").isNotNull() & ~is_header)
    return FeatureFiles(
        FeatureTable(valid_rows, pages), rejected.select("file", "line", "reason")
    )


def _read_classified_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines and run all header-independent checks, so the files are scanned only once."""
    line = col("value")
    line_error = (
        when(line.startswith(HEADER_START), "repeated header")
        .when(trim(line) == "", "blank line")
        .when(line.startswith(",") | line.startswith('"",'), "no user id")
        .when(~line.rlike(ID_AND_LABEL_PATTERN), "label is not 0 or 1")
        .when(~line.rlike(DATA_ROW_PATTERN), "cell is not a number")
    )
    in_first_block = col("_metadata.file_block_start") == 0
    return spark.read.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        when(in_first_block, monotonically_increasing_id()).alias("line_no"),
        when(line.startswith(HEADER_START), line).alias("header"),
        size(split_cells(line)).alias("cell_count"),
        line_error.alias("fault"),
        line.alias("line"),
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Parse the first line of each file and keep the valid headers.

    A task reads its block in order, so the first line has the lowest ``line_no``.
    """
    cells, num_fixed = col("cells"), len(CSV_HEADER)
    pages = transform(
        F.slice(cells, num_fixed + 1, size(cells)), lambda cell: decode_cell(cell)
    )
    has_valid_prefix = F.slice(cells, 1, num_fixed) == lit(list(CSV_HEADER.values()))
    header_cells = split_cells(min_by("header", "line_no"))
    return (
        lines.groupBy("file")
        .agg(F.min("line_no").alias("header_no"), header_cells.alias("cells"))
        .where(has_valid_prefix & (size(array_distinct(cells)) == size(cells)))
        .select("file", "header_no", size(cells).alias("width"), pages.alias("pages"))
    )


def _parse_feature_value(feature_index: int) -> Column:
    position = get("positions", feature_index)
    cell = get("cells", position)
    return when(position < 0, 0.0).when(cell != "", cell.try_cast("double"))
