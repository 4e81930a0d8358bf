"""SparkSession setup, with configuration tuned for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# The JVM doesn't JIT-compile methods larger than 8,000 bytes, and Spark generates such methods for stages that
# transform dozens of columns. With this limit, Spark runs those stages as smaller methods, several times faster.
_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
_LARGEST_COMPILED_METHOD = "8000"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark remove a checkpoint once no DataFrame refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column operation makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The studies run more distinct stages than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds JARs to its session, and per-session class loaders force every stream to recompile its stages.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tamiz").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_wide_table_codegen(spark: SparkSession) -> None:
    """Cap generated method size to allow JIT compilation, unless a limit is already set. Results are unaffected."""
    if spark.conf.get(_METHOD_LIMIT_SETTING, None) is None:
        spark.conf.set(_METHOD_LIMIT_SETTING, _LARGEST_COMPILED_METHOD)
