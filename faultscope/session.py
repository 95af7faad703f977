"""Spark session setup for jobs run from the command line."""

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the call site of each column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and batches repeat the same stages; these settings let them reuse classes from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Aggregates compress so well that the default 1 MB minimum partition size is far too much work for one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(master: str | None = None) -> SparkSession:
    """Get or create a Spark session. Resource sizing is left to ``spark-submit`` and the cluster defaults."""
    builder = SparkSession.builder.appName("faultscope").config(map=SESSION_SETTINGS)
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, a proxy for the expected job size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
