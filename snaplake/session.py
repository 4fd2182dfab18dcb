"""SparkSession factory with the default configuration that the jobs are tuned for."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Use adaptive query execution to split partitions with skewed join keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The streaming queries have no watermark to evict state, so store it on disk in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing each expression's call site costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs with many steps exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_or_create_session(app_name: str = "snaplake") -> SparkSession:
    """Return the active session, or create one using `DEFAULT_SPARK_CONF` for unset options."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    # SparkConf only picks up spark-submit options once the JVM is running.
    SparkContext._ensure_initialized()
    conf = SparkConf()
    for key, value in DEFAULT_SPARK_CONF.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()
