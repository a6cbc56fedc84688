"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Defaults, applied only when not set by spark-submit, the cluster or the caller.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Iterative jobs and micro-batches repeat the same stages; these settings let them reuse the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "callweave", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the recommended settings, or reuse the active session."""
    overrides = list((settings or {}).items())
    # The spark-submit configuration is only visible once the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    if SparkSession.getActiveSession() is None:
        for key, value in RECOMMENDED_SETTINGS.items():
            conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).appName(name).getOrCreate()
