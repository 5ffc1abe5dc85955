"""Spark session setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.ui.enabled": "false",
    # With a single session, an isolated class loader would only compile generated code twice.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(app_name: str = "ebbwatch", **settings: str) -> SparkSession:
    """Get or create a session. The cluster sets master, resources and ``spark.checkpoint.dir``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | settings)
        .getOrCreate()
    )
