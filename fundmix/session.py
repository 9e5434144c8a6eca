"""SparkSession builders with the configuration the jobs are tuned for.

Library functions use the caller's session and never modify its SQL configuration. This module is
only used by the CLI, notebooks and tests.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce partitions in cached plans, so writing a cached DataFrame does not produce small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Decoded files are cached between job steps, so compress them to reduce the size of disk spills.
    "spark.rdd.compress": "true",
    # A micro-batch or graph iteration can exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session for a submitted job; master, memory and parallelism come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("fundmix")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    return get_session({**local_settings, **(settings or {})})
