"""SparkSession defaults tuned for these jobs. Job results do not depend on these settings."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.app.name": "fieldlake",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs share their write steps, and a single load generates more classes than the default
    # codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession; ``settings`` override the defaults."""
    conf = SparkConf().setAll(list((_DEFAULT_CONFIG | (settings or {})).items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()
