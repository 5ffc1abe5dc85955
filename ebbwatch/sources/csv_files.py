"""Lossless CSV reading and writing, and the three report formats that use it.

Quoting follows RFC 4180. A null is an empty cell and an empty string is ``""``. Spaces, commas,
quotes and line breaks inside a value are preserved.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from ebbwatch.filesystem import replacing

DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}

# Limit file size because a multiline CSV file is not splittable and is read by a single task.
ROWS_PER_FILE = 2_000_000

WRITE_OPTIONS = DIALECT | {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": ROWS_PER_FILE,
}

# With the default nullValue, Spark also reads a quoted empty string as null. With this Unicode
# noncharacter, only an unquoted empty cell is null. A string made up entirely of markers is
# escaped on write by appending one more.
NULL_MARKER = chr(0xFFFF)


def _replace_in_string_columns(
    rows: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    string_columns = [name for name, sql_type in rows.dtypes if sql_type == "string"]
    return rows.withColumns(
        {name: regexp_replace(name, pattern, replacement) for name in string_columns}
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, overwriting any existing output."""
    escaped = _replace_in_string_columns(
        rows, rf"\A{NULL_MARKER}+\z", f"$0{NULL_MARKER}"
    )
    with replacing(rows.sparkSession, path):
        escaped.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of ``write_csv``. Fail if a header or value does not match the schema."""
    options = DIALECT | {
        "multiLine": True,
        "nullValue": NULL_MARKER,
        "enforceSchema": False,
    }
    rows = spark.read.schema(schema).options(**options, mode="FAILFAST").csv(path)
    return _replace_in_string_columns(rows, rf"\A{NULL_MARKER}({NULL_MARKER}+)\z", "$1")


@dataclass(frozen=True)
class ReportFormat:
    """The schema and file layout of a CSV report.

    Attributes:
        single_file_order: If set, the report is written as one file sorted by these columns. Use
            only for reports whose size does not grow with the number of users or events.
    """

    schema: str
    single_file_order: tuple[str, ...] = ()

    def write(self, report: DataFrame, path: str) -> None:
        if self.single_file_order:
            report = report.repartition(1).sortWithinPartitions(*self.single_file_order)
        write_csv(report, path)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return read_csv(spark, path, self.schema)


LEVEL_REPORT = ReportFormat("churn int, user_id string, level string")
SONG_REPORT = ReportFormat("churn int, count bigint")
PAGE_REPORT = ReportFormat(
    "page string, churn int, count_s bigint, count bigint, prop double",
    single_file_order=("page", "churn"),
)
