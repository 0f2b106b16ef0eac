"""SparkSession defaults for the mart's jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC clock, adaptive execution (coalescing,
# skew splitting, runtime broadcast choice) and an RocksDB state store so
# streaming de-duplication state lives off-heap and survives restarts.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "kpiforge",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the mart's defaults.

    ``conf`` entries override the defaults; cluster deployments normally pass
    ``spark.sql.shuffle.partitions`` sized to the data and
    ``spark.checkpoint.dir`` pointing at shared storage.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
