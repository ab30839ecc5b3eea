"""Engagement of posts on both sides: totals and exact percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadlens.functions.expressions import label_of
from spreadlens.operators.updates import LATEST_POSTS_SQL

#: Percentiles reported, in percent.
PERCENTILES = {"median": 50, "p90": 90, "p99": 99}
#: Counts are 32-bit, so their upper halves form at most 2**16 ranges of at most 2**16 values each.
RANGE_BITS = 16


def engagement_report(posts: DataFrame) -> DataFrame:
    """``label, measure, posts, total, mean, median, p90, p99``: retweets and
    favourites of posts linking to misinformation and of all others.

    ``posts`` has one row per post.  Posts without a label are left out, those
    without a count only for that measure.  A percentile is the smallest count
    that at least so many percent of the posts do not exceed, never a value
    between two counts.  Posts are first counted per distinct value.  The value
    is then found in two steps, the range that holds it and its place there,
    so that no task sorts more than 65,536 rows of a group.
    """
    group = ["label", "measure"]
    measured = F.array(F.struct(F.lit("retweets").alias("measure"), F.col("Tweet.retweetCount").alias("value")),
                       F.struct(F.lit("favourites").alias("measure"), F.col("Tweet.favouriteCount").alias("value")))
    counts = (posts.where(F.col("type_page").isNotNull())
              .select(label_of(F.col("type_page")).alias("label"), F.inline(measured)).where(F.col("value").isNotNull())
              .groupBy(*group, F.shiftright("value", RANGE_BITS).alias("range"), "value").agg(F.count(F.lit(1)).alias("n")))
    ranges = counts.groupBy(*group, "range").agg(F.sum("n").alias("n"), F.sum(F.col("value").cast("long") * F.col("n")).alias("total"))
    totals = (ranges.groupBy(*group).agg(F.sum("n").cast("long").alias("posts"), F.sum("total").cast("long").alias("total"))
              .withColumn("mean", F.col("total") / F.col("posts")))

    wanted = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(p).alias("percent")) for name, p in PERCENTILES.items()])
    by_range = Window.partitionBy(*group).orderBy("range")
    reached = (ranges.select(*group, "range", (F.sum("n").over(by_range) - F.col("n")).alias("below"), F.sum("n").over(by_range).alias("upto"),
                             F.sum("n").over(Window.partitionBy(*group)).alias("posts"))
               .withColumn("p", F.explode(wanted))
               .where((100 * F.col("below") < F.col("p.percent") * F.col("posts")) & (100 * F.col("upto") >= F.col("p.percent") * F.col("posts"))))
    by_value = Window.partitionBy(*group, "p.name").orderBy("value")
    found = (counts.join(reached.select(*group, "range", "p", "below", "posts"), [*group, "range"])
             .withColumn("upto", F.col("below") + F.sum("n").over(by_value))
             .where(100 * F.col("upto") >= F.col("p.percent") * F.col("posts"))
             .groupBy(*group).agg(*[F.min(F.when(F.col("p.name") == name, F.col("value"))).cast("long").alias(name) for name in PERCENTILES]))
    return totals.join(found, group)


# Plain SQL statement (DuckDB dialect) over ``tweets`` and ``tweet_updates`` views.
ENGAGEMENT_REPORT_SQL = f"""
WITH posts AS ({LATEST_POSTS_SQL}),
counts AS (
  SELECT CASE WHEN lower(type_page) = 'misinformation' THEN 'misinformation' ELSE 'information' END AS label, measure, value
  FROM (SELECT type_page, 'retweets' AS measure, retweets AS value FROM posts
        UNION ALL SELECT type_page, 'favourites', favourites FROM posts)
  WHERE type_page IS NOT NULL AND value IS NOT NULL),
placed AS (
  SELECT *, count(*) OVER (PARTITION BY label, measure ORDER BY value RANGE UNBOUNDED PRECEDING) AS upto,
         count(*) OVER (PARTITION BY label, measure) AS n
  FROM counts)
SELECT label, measure, count(*)::BIGINT AS posts, sum(value)::BIGINT AS total, sum(value)::DOUBLE / count(*)::DOUBLE AS mean,
       min(value) FILTER (WHERE 100 * upto >= 50 * n)::BIGINT AS median,
       min(value) FILTER (WHERE 100 * upto >= 90 * n)::BIGINT AS p90,
       min(value) FILTER (WHERE 100 * upto >= 99 * n)::BIGINT AS p99
FROM placed GROUP BY label, measure
"""
