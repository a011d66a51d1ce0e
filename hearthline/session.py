"""Spark session setup for running the jobs in local mode."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def get_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local session, or return the active one.

    The jobs do not depend on these settings, so on a cluster you can pass them your existing session.
    """
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "12g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:InitialRAMPercentage=12",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Cells compress to a few bytes each, so even a megabyte is worth splitting across several cores.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # A single feed generates more classes than the default codegen cache size of 100.
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("hearthline")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()
