"""Read and write feature tables as Parquet or CSV, with a schema sidecar file."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    nullif,
    rtrim,
    when,
)

from ebbwatch.filesystem import Location, replacing
from ebbwatch.functions.barrier import evaluate_once
from ebbwatch.functions.csv_cells import (
    EMPTY_ESCAPE,
    ESCAPES,
    decode_cell,
    escape_newlines,
    split_cells,
)
from ebbwatch.operators.features import FeatureTable
from ebbwatch.schemas import to_ddl
from ebbwatch.sources.csv_files import WRITE_OPTIONS

CELLS_PER_FILE = 10_000_000
LAYOUT_FILE = "_layout.json"

# The fixed leading columns of every feature CSV, mapped to their header names.
CSV_HEADER = {
    "user_id": "userId",
    "churn": "churn",
    "gender_code": "new_gender",
    "max_level": "max_level",
    "avg_length": "avgLength",
    "max_length": "maxLength",
    "min_length": "minLength",
    "songs_count": "songs_count",
    "session_count": "session_count",
}
HEADER_START = ",".join(CSV_HEADER.values())


def write_feature_parquet(table: FeatureTable, path: str) -> None:
    """Write Parquet with one column per feature, overwriting any existing table."""
    with replacing(table.rows.sparkSession, path):
        table.wide().write.mode("overwrite").parquet(path)
    _write_layout(table, path, "parquet")


def write_feature_csv(table: FeatureTable, path: str) -> None:
    """Write CSV files sorted lexicographically by user ID, overwriting any existing table.

    Each file's header uses the original page names, so the files are self-describing. The header
    is written as a data row because page names may differ only in case, while column names cannot.
    """
    user_id, *value_columns = table.wide().columns
    cells = array(
        escape_newlines(col(user_id)),
        *[col(name).cast("string") for name in value_columns],
    )
    fixed_headers = list(CSV_HEADER.values())
    escapes = str.maketrans(ESCAPES)
    pages = [
        page.translate(escapes) + EMPTY_ESCAPE * (page in fixed_headers)
        for page in table.pages
    ]
    header = lit([*fixed_headers, *pages, *table.extras])

    rows_per_file = CELLS_PER_FILE // len(value_columns)
    is_file_start = monotonically_increasing_id() % 2**33 % rows_per_file == 0
    lines = when(is_file_start, array(header, cells)).otherwise(array(cells))
    rows = (
        table.wide()
        .orderBy("user_id")
        .select(lines.alias("lines"))
        .select(explode("lines").alias("cells"))
        .selectExpr([f"cells[{i}]" for i in range(len(value_columns) + 1)])
    )
    options = WRITE_OPTIONS | {"header": False, "maxRecordsPerFile": rows_per_file + 1}
    with replacing(rows.sparkSession, path):
        rows.write.mode("overwrite").options(**options).csv(path)
    _write_layout(table, path, "csv")


def copy_feature_csv(spark: SparkSession, path: str, new_path: str) -> None:
    """Copy a table's CSV files to a new directory without the schema sidecar."""
    files = spark.read.text(path, wholetext=True).where(col("value") != "")
    contents = files.select(rtrim("value", lit("\n")))
    contents.write.option("maxRecordsPerFile", 1).text(new_path)


def _write_layout(table: FeatureTable, path: str, file_format: str) -> None:
    layout = {
        "format": file_format,
        "columns": dict(table.wide().dtypes),
        "pages": [
            {"page": page, "column": column} for page, column in table.pages.items()
        ],
        "extras": list(table.extras),
    }
    Location(table.rows.sparkSession, f"{path}/{LAYOUT_FILE}").create_json(layout)


def is_feature_table(spark: SparkSession, path: str) -> bool:
    """Return whether the path contains a complete feature table written by this module."""
    return Location(spark, f"{path}/{LAYOUT_FILE}").exists()


def read_feature_table(spark: SparkSession, path: str) -> FeatureTable:
    """Read a Parquet or CSV table using its stored schema, preserving leading zeros in IDs."""
    layout = Location(spark, f"{path}/{LAYOUT_FILE}").read_json()
    types = layout["columns"]
    if layout["format"] == "parquet":
        rows = spark.read.schema(to_ddl(types)).parquet(path)
    else:
        lines = spark.read.text(path).where(~col("value").startswith(HEADER_START))
        cells = [nullif(col("cells")[i], lit("")) for i in range(len(types))]
        named_cells = zip(types, [decode_cell(cells[0]), *cells[1:]], strict=True)
        rows = lines.select(
            evaluate_once(split_cells(col("value")).alias("cells"))
        ).select(*[cell.cast(types[name]).alias(name) for name, cell in named_cells])
    pages = {entry["page"]: entry["column"] for entry in layout["pages"]}
    return FeatureTable(rows, pages, tuple(layout["extras"]))
