"""Session settings the analyses are tuned for.

Operators never create sessions; this helper is for the command line and
for notebooks.  Adaptive execution is what sizes joins at run time: a side
whose shuffle output turns out small is broadcast, a skewed partition (one
busy account, one popular hashtag) is split, and small partitions are
coalesced.  No operator hard-codes a broadcast of data whose size grows
with the input.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Input splits and post-shuffle partitions of about 256 MB: the scans read
    # only a few nested columns, so a split decodes to far less than that.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Streaming state (per-account counts, every seen hashtag-user edge) grows
    # with the data; RocksDB keeps it off the JVM heap and checkpoints changes.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "spreadlens", master: str | None = None,
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`DEFAULTS` (overridable through ``conf``).

    ``shuffle_partitions`` is the initial shuffle width; adaptive execution
    coalesces it to the advisory size, so set it generously, to roughly the
    largest shuffle's bytes divided by 256 MB (thousands for tens of
    terabytes of posts).

    ``checkpoint_dir`` is applied only when the cluster has not configured
    ``spark.checkpoint.dir`` already; it must be a folder every executor can
    reach.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not (spark.sparkContext.getCheckpointDir()
                               or spark.conf.get("spark.checkpoint.dir", None)):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
