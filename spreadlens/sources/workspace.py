"""Shared scratch space for jobs that save a table and read it back.

The folder comes from the session (``spark.checkpoint.dir``, the folder the
cluster shares for reliable checkpoints); the library never picks a
machine-local temporary folder itself.  Stages are removed with
:func:`discard` as soon as nothing reads them, and whatever is left when
the Python process ends is removed then.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Scratch folders made by this process, each with what is needed to remove it.
_made: dict[str, tuple] = {}


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raise if none is configured."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared folder for one run's outputs."""
    return f"{shared_root(spark)}/spreadlens/{label}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is at ``path``, in whatever file system it names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Cuts lineage like a reliable checkpoint, but computes ``df`` only once
    and gives later stages real file sizes to plan with.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    _made[path] = (spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration())
    df.write.parquet(path)
    saved = spark.read.schema(df.schema).parquet(path)
    saved.scratch = path
    return saved


def discard(saved: DataFrame) -> None:
    """Remove the folder behind a table that :func:`materialize` returned in
    this process; anything else is left alone."""
    path = vars(saved).get("scratch")
    if path in _made:
        _remove(path, *_made.pop(path))


def _remove(path: str, jvm, conf) -> None:
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(conf).delete(target, True)


@atexit.register
def _remove_leftovers() -> None:
    while _made:
        path, found = _made.popitem()
        try:
            _remove(path, *found)
        except Exception:  # the JVM may have ended first
            return
