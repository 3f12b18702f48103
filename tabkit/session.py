"""SparkSession configuration for the CLI. Jobs also work in any other session."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Clean up the checkpoints of DataFrames that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Pixel and categorical data compress so well that a few megabytes warrant several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Fitting runs dozens of short queries; these three settings reduce the per-query overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def create_session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with `SPARK_CONF`, leaving the master and cluster settings to the caller."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)
