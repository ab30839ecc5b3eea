"""Incremental analyses over posts arriving as a stream.

Each builder turns a streaming DataFrame of posts (the stored post layout)
into the streaming state its table needs; :mod:`spreadlens.streaming.tables`
keeps the table current and reads it back.  State per key is additive, so
the final tables equal the batch analyses over the same rows, whatever
order they arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spreadlens import schemas

from spreadlens.functions import label_of
from spreadlens.operators import groups as grp
from spreadlens.operators import polarity as pol
from spreadlens.operators.posts import HASHTAG, hashtag_uses
from spreadlens.sources.tables import table_exists
from spreadlens.streaming import tables

#: How far event time may lag the latest time seen before a day is closed.
LATENESS = "30 days"


def read_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts arriving as Parquet files in ``folder`` (optionally only files
    matching ``file_glob``), read with the declared ``schema``."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of a Parquet table as a stream, stored as one file or as a
    folder of part files, including those that arrive later."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if system.getFileStatus(target).isDirectory():
        return read_stream(spark, path, schema)
    return read_stream(spark, path.rpartition("/")[0], schema, file_glob=target.getName())


# --- user polarity -------------------------------------------------------------

POLARITY_KEYS = ("user", "friends_followers")


def polarity_state(posts: DataFrame) -> DataFrame:
    """Running post counts per (user, ratio); emitted rows are final polarity."""
    return pol.polarity_counts(posts)


def current_polarity(spark: SparkSession, path: str) -> DataFrame:
    return tables.read_current(spark, path, POLARITY_KEYS, schemas.POLARITY)


def keep_polarity(posts: DataFrame, path: str, checkpoint: str, **trigger):
    """Keep the polarity table at ``path`` current as posts arrive."""
    return tables.start(polarity_state(posts), path, checkpoint, "update",
                        finalize=pol.polarity_from_counts, **trigger)


# --- hashtag groups --------------------------------------------------------------

def hashtag_edge_state(posts: DataFrame) -> DataFrame:
    """Each (hashtag, user) edge once, the first time it is seen."""
    return hashtag_uses(posts).select(HASHTAG, "user").dropDuplicates([HASHTAG, "user"])


def keep_hashtag_edges(posts: DataFrame, path: str, checkpoint: str, **trigger):
    """Append newly seen (hashtag, user) edges; groups are derived on read."""
    return tables.start(hashtag_edge_state(posts), path, checkpoint, "append", **trigger)


def current_hashtag_groups(spark: SparkSession, path: str) -> DataFrame:
    if not table_exists(spark, path):
        return spark.createDataFrame([], schemas.HASHTAGS_GROUP)
    edges = spark.read.parquet(path).select(HASHTAG, "user").distinct()
    return grp.groups_from_edges(edges, HASHTAG)


# --- posts per source type ----------------------------------------------------------

def source_count_state(posts: DataFrame) -> DataFrame:
    return posts.groupBy("type_page").agg(F.count("type_page").cast("long").alias("tweets"))


def keep_source_counts(posts: DataFrame, path: str, checkpoint: str, **trigger):
    return tables.start(source_count_state(posts), path, checkpoint, "update", **trigger)


def current_source_counts(spark: SparkSession, path: str) -> DataFrame:
    state = T.StructType([T.StructField("type_page", T.StringType()), T.StructField("tweets", T.LongType())])
    return (tables.read_current(spark, path, ["type_page"], state)
            .select(F.col("type_page").alias("polarity"), "tweets"))


# --- daily counts with event-time windows ----------------------------------------------

def _instant(wall_clock_utc):
    """A UTC wall-clock ``timestamp_ntz`` as an instant (``timestamp``)."""
    micros = F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), wall_clock_utc)
    return F.timestamp_micros(micros)


def daily_count_state(posts: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Posts per UTC day and side.  Days more than ``lateness`` behind the
    latest event time are closed: their state is dropped and later rows
    for them are ignored."""
    when = F.coalesce(F.col("postDate"), F.col("tweetDate"))
    return (
        posts.where(when.isNotNull() & F.col("type_page").isNotNull())
        .select(_instant(when).alias("event_time"), label_of(F.col("type_page")).alias("label"))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day"), "label")
        .agg(F.count(F.lit(1)).cast("long").alias("tweets"))
    )


def _day_rows(batch: DataFrame) -> DataFrame:
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("window.start")) / F.lit(86_400_000_000)).cast("int"))
    return batch.select(day.alias("day"), "label", "tweets")


def keep_daily_counts(posts: DataFrame, path: str, checkpoint: str, lateness: str = LATENESS, **trigger):
    return tables.start(daily_count_state(posts, lateness), path, checkpoint, "update",
                        finalize=_day_rows, **trigger)


def current_daily_counts(spark: SparkSession, path: str) -> DataFrame:
    state = T.StructType([T.StructField("day", T.DateType()), T.StructField("label", T.StringType()),
                          T.StructField("tweets", T.LongType())])
    return tables.read_current(spark, path, ["day", "label"], state)
