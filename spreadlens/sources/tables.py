"""Scans and sinks.

Posts are read with a declared schema, so a JSON dump or a document store
reached through a Spark connector yields the same columns as Parquet, and
Catalyst prunes unused nested fields at the scan.  Derived tables are
written with an explicit save mode; the default refuses to overwrite, so a
rerun never silently appends a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from spreadlens import schemas


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tweets(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                schema: StructType = schemas.TWEETS, **options: str) -> DataFrame:
    """Read posts from ``path`` in format ``fmt`` with the declared schema.

    ``fmt`` may be any Spark source (``parquet``, ``json``, ``orc`` or a
    connector's short name); ``options`` pass through to the reader.  A
    connector that finds its data by options (address, database, collection)
    needs no ``path``, so one job can read several collections.  For
    document-store dumps in extended JSON, use
    :func:`spreadlens.sources.documents.normalize_tweets` instead.
    """
    reader = spark.read.format(fmt).options(**options)
    if fmt == "parquet":
        df = reader.load(path)
        return df.select(*[c for c in schema.fieldNames() if c in df.columns])
    return reader.schema(schema).load(path)


def save_table(df: DataFrame, path: str, mode: str = "errorifexists",
               fmt: str = "parquet", **options: str) -> None:
    """Write ``df`` to ``path``; by default fail if the target exists."""
    df.write.format(fmt).mode(mode).options(**options).save(path)


def read_saved(spark: SparkSession, path: str, schema: StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read a derived table written by :func:`save_table`."""
    reader = spark.read.format(fmt)
    if schema is not None and fmt != "parquet":
        reader = reader.schema(schema)
    df = reader.load(path)
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True if a readable table of format ``fmt`` is at ``path``."""
    try:
        spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return False
    return True


def register_views(spark: SparkSession, data_dir: str,
                   names: tuple[str, ...] = ("tweets", "tweet_docs", "tweet_updates")) -> list[str]:
    """Register ``<data_dir>/<name>.parquet`` tables as temporary views so
    they can be queried with ``spark.sql``; returns the names registered."""
    done = []
    for name in names:
        path = table_path(data_dir, name)
        if table_exists(spark, path):
            spark.read.parquet(path).createOrReplaceTempView(name)
            done.append(name)
    return done
