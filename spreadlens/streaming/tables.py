"""A table that a streaming query keeps current, one micro-batch at a time.

Each micro-batch writes the rows it changed to ``<path>/batch=<id>`` with
``overwrite``.  A batch replayed after a restart (Spark re-runs the last
uncommitted batch with the same id and data) rewrites the same folder, so
nothing is counted twice; a batch that never committed is simply redone.
Readers see the newest row per key across batches.  On a long-running
stream, :func:`compact` writes the current rows as a snapshot (tagged with
the last batch it covers); readers given the snapshot then read only the
batches after it, found by partition pruning on the batch number.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spreadlens.sources.tables import table_exists

BATCH = "batch"


def batch_writer(path: str, finalize: Callable[[DataFrame], DataFrame] | None = None):
    """``foreachBatch`` function writing each batch's rows idempotently."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = finalize(batch) if finalize is not None else batch
        rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")
    return write


def start(stream: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
          finalize: Callable[[DataFrame], DataFrame] | None = None,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start keeping ``path`` current from ``stream``.

    ``available_now`` processes what is there in one or more batches and
    stops; otherwise the query runs every ``processing_time``.
    """
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(path, finalize)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_current(spark: SparkSession, path: str, keys: Sequence[str], schema=None,
                 snapshot: str | None = None) -> DataFrame:
    """The newest row per key over all batches written so far (empty, with
    ``schema``, if no batch has been written yet).

    With ``snapshot`` (written by :func:`compact`), only batches after the
    snapshot are read and combined with it.
    """
    if not table_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(f"no batch written under {path}")
        return spark.createDataFrame([], schema)
    written = spark.read.parquet(path)
    if snapshot is not None:
        base = spark.read.parquet(snapshot)
        covered = base.agg(F.max(BATCH)).first()[0]
        written = base.unionByName(written.where(F.col(BATCH) > F.lit(covered)))
    values = [c for c in written.columns if c not in (*keys, BATCH)]
    latest = written.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("v"))
    out = latest.select(*keys, "v.*")
    return out.select(*schema.fieldNames()) if schema is not None else out


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def compact(spark: SparkSession, path: str, keys: Sequence[str], snapshot: str,
            previous: str | None = None) -> str:
    """Write the current rows of ``path`` (optionally on top of an earlier
    snapshot ``previous``) to the new folder ``snapshot``, each row tagged
    with the last batch number it covers.  Returns ``snapshot``."""
    current = read_current(spark, path, keys, snapshot=previous)
    last = spark.read.parquet(path).agg(F.max(BATCH)).first()[0]
    current.withColumn(BATCH, F.lit(last)).write.parquet(snapshot)
    return snapshot
