"""Build a Spark session tuned for these jobs. They also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# These take effect only when the session is created here.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # A micro-batch uses more generated classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column operation doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has column statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let adaptive query execution resize the partitions of cached micro-batches too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Seen IDs never expire, so store streaming state on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": _STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    name: str = "newsgauge",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, applying ``SQL_DEFAULTS`` only for keys that are not already set."""
    builder = SparkSession.builder.appName(name).config(map=STARTUP_CONFIG)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(config or {})).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
