from pathlib import Path

from pyspark.sql import SparkSession

from tallystar.session import (
    BROADCAST_BYTES_KEY,
    ROWS_PER_RANGE_KEY,
    STREAM_BATCH_BYTES,
    build_session,
)

# Maps each end-to-end job scenario to the names of its Spark session and data directory fixtures.
SCENARIOS = {
    "typical": ("spark", "sample_dir"),
    "awkward": ("large_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


def build_local_session(base_dir: Path) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        # Disable the optimising JIT compiler: its overhead outweighs the benefit for thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def build_large_scale_session(spark: SparkSession) -> SparkSession:
    """Build a session that forces large-table code paths on small inputs: range-partitioned groups and salted joins."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_RANGE_KEY, "7")
    session.conf.set(BROADCAST_BYTES_KEY, "0")
    session.conf.set(STREAM_BATCH_BYTES, "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
