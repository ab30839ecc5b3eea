"""Zero-based global row positions without funnelling rows through one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlens.sources.workspace import materialize


def with_global_position(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name`` = zero-based position of each row in ``order``.

    ``order`` must be a total order (unique keys), so the numbering does not
    depend on partitioning.  Rows are range-partitioned and sorted within each
    partition; a row's position is the number of rows in earlier partitions
    plus its index inside its own.  Only one row per partition is aggregated
    to compute those offsets, so the broadcast table is bounded by the
    partition count rather than by the data.

    The tagged rows are written once to the session's shared folder before
    the offsets are counted: partition ids are a property of one execution,
    so both the counts and the rows must come from the same stored copy.
    """
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged, "positions")
    offsets = (
        tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    local = F.col("_seq") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local).cast("long"))
        .drop("_part", "_seq", "_offset")
    )
