"""SparkSession factories for tests."""

from pathlib import Path

from pyspark.sql import SparkSession

from callweave.operators.skew import HOT_ROWS_SETTING
from callweave.session import build_session


def create_local_session(base_dir: Path) -> SparkSession:
    """Create a small session that stores files in ``base_dir``. Its time zone has DST, which must not affect results."""
    config = {
        "spark.master": "local[*]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "3",
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    spark = build_session("tests", config)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def create_stress_session(spark: SparkSession, hot_rows: int = 200) -> SparkSession:
    """Create a session that simulates large tables by disabling auto-broadcast and lowering the hot-key threshold."""
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, hot_rows)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session
