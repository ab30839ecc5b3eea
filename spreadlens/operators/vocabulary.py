"""Vocabularies: the distinct raw hashtag texts and mentioned handles.

Values are raw here (case, accents, underscores and empty strings kept), so
``Vote`` and ``vote`` are two entries.  Only the nested text field is read
from the scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Relative standard error target of the approximate counts: about 0.8%
#: with 2**14 buckets, far inside a 5% tolerance.
SKETCH_LG_K = 14


def raw_hashtags(tweets: DataFrame) -> DataFrame:
    return (tweets.select(F.explode(F.col("Tweet.hashtagEntities.text")).alias("hashtag"))
            .where(F.col("hashtag").isNotNull()))


def raw_mentions(tweets: DataFrame) -> DataFrame:
    return (tweets.select(F.explode(F.col("Tweet.userMentionEntities.screenName")).alias("mention"))
            .where(F.col("mention").isNotNull()))


def distinct_hashtags(tweets: DataFrame) -> DataFrame:
    """Sorted distinct raw hashtag texts."""
    return raw_hashtags(tweets).distinct().orderBy("hashtag")


def distinct_mentions(tweets: DataFrame) -> DataFrame:
    """Sorted distinct raw mentioned handles."""
    return raw_mentions(tweets).distinct().orderBy("mention")


def hashtag_count(tweets: DataFrame) -> DataFrame:
    """One row: the number of distinct raw hashtag texts."""
    return raw_hashtags(tweets).agg(F.count_distinct("hashtag").cast("long").alias("count"))


def mention_count(tweets: DataFrame) -> DataFrame:
    """One row: the number of distinct raw mentioned handles."""
    return raw_mentions(tweets).agg(F.count_distinct("mention").cast("long").alias("count"))


def sketch_estimate(col: Column) -> Column:
    """Distinct count of non-null values from a mergeable HLL sketch.

    The sketch holds hashes of the values, as it would leave out empty strings.

    Small inputs stay in the sketch's exact list mode, so counts below a
    few hundred come out exact; large ones carry ~0.8% relative error.
    Partial sketches are merged after the shuffle, so state per key is a few
    kilobytes whatever the data size.
    """
    hashed = F.when(col.isNotNull(), F.xxhash64(col))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_LG_K)), F.lit(0)).cast("double")


def approx_hashtag_count(tweets: DataFrame) -> DataFrame:
    return raw_hashtags(tweets).agg(sketch_estimate(F.col("hashtag")).alias("count"))


def approx_mention_count(tweets: DataFrame) -> DataFrame:
    return raw_mentions(tweets).agg(sketch_estimate(F.col("mention")).alias("count"))


def vocabulary(tweets: DataFrame) -> DataFrame:
    """Every distinct raw hashtag and mention as ``kind, value`` rows, sorted."""
    both = tweets.select(F.explode(F.concat(
        F.transform(F.coalesce(F.col("Tweet.hashtagEntities.text"), F.array()),
                    lambda t: F.struct(F.lit("hashtag").alias("kind"), t.alias("value"))),
        F.transform(F.coalesce(F.col("Tweet.userMentionEntities.screenName"), F.array()),
                    lambda m: F.struct(F.lit("mention").alias("kind"), m.alias("value"))),
    )).alias("e")).select("e.kind", "e.value")
    return both.where(F.col("value").isNotNull()).distinct().orderBy("kind", "value")


def vocabulary_sizes(vocab: DataFrame) -> DataFrame:
    """Distinct entries per kind of a :func:`vocabulary` result."""
    return vocab.groupBy("kind").agg(F.count(F.lit(1)).cast("long").alias("count")).orderBy("kind")


_RAW_HASHTAGS = "SELECT unnest(Tweet.hashtagEntities).text AS hashtag FROM tweets"
_RAW_MENTIONS = "SELECT unnest(Tweet.userMentionEntities).screenName AS mention FROM tweets"

# Plain SQL statements (DuckDB dialect) over a ``tweets`` view.
DISTINCT_HASHTAGS_SQL = f"SELECT DISTINCT hashtag FROM ({_RAW_HASHTAGS}) WHERE hashtag IS NOT NULL"
DISTINCT_MENTIONS_SQL = f"SELECT DISTINCT mention FROM ({_RAW_MENTIONS}) WHERE mention IS NOT NULL"
HASHTAG_COUNT_SQL = f"SELECT count(DISTINCT hashtag)::BIGINT AS count FROM ({_RAW_HASHTAGS})"
MENTION_COUNT_SQL = f"SELECT count(DISTINCT mention)::BIGINT AS count FROM ({_RAW_MENTIONS})"
VOCABULARY_SQL = f"""
SELECT DISTINCT 'hashtag' AS kind, hashtag AS value FROM ({_RAW_HASHTAGS}) WHERE hashtag IS NOT NULL
UNION
SELECT DISTINCT 'mention', mention FROM ({_RAW_MENTIONS}) WHERE mention IS NOT NULL
"""
