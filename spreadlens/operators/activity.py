"""When accounts post and what leads each week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlens.functions import utc_day
from spreadlens.operators.origins import post_time
from spreadlens.operators.posts import HASHTAG, authored, hashtag_of

SECOND = 1_000_000
#: Gaps in microseconds are grouped into ranges of this many bits, about a second each.
RANGE_BITS = 20
#: An account needs more than five posts for its rhythm to mean anything.
MIN_RHYTHM_POSTS = 6


def microseconds(time: Column) -> Column:
    """Microseconds since 1970 of a time without a zone, whatever the session's zone."""
    whole = F.unix_date(F.to_date(time)).cast("long") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60
    return whole * SECOND + (F.date_part(F.lit("SECOND"), time) * SECOND).cast("long")


def posting_rhythm(tweets: DataFrame, *, min_posts: int = MIN_RHYTHM_POSTS) -> DataFrame:
    """``user, posts, median_gap, variation, active_hours, busiest_day`` for
    every account with at least ``min_posts`` posts at a known time.

    Repeated rows of a post count once, at the earliest time.  ``median_gap``
    is the smallest gap in seconds that at least half of the gaps don't exceed;
    ``variation`` is the gaps' standard deviation over their mean, null if all
    are 0.  A machine posts evenly (low variation), fast, or at all hours.

    No task sorts all posts of an account: gaps are taken within each hour, and
    between hours from their first and last posts.  The median is found in two
    steps, first the range of gaps that holds it and then its place there.
    """
    at = F.col("at")
    posts = (authored(tweets).where(post_time().isNotNull())
             .groupBy("user", "id_tweet").agg(F.min(post_time()).alias("time"))
             .select("user", microseconds(F.col("time")).alias("at"))
             .withColumn("hour", F.floor(at / (3600 * SECOND)))
             .groupBy("user", "hour", "at").agg(F.count(F.lit(1)).alias("n")))
    in_hour = Window.partitionBy("user", "hour").orderBy("at")
    steps = posts.withColumn("gap", at - F.lag("at").over(in_hour))

    hours = steps.groupBy("user", "hour").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.sum("n").alias("n"))
    by_hour = Window.partitionBy("user").orderBy("hour")
    between = hours.select("user", (F.col("first") - F.lag("last").over(by_hour)).alias("gap"), F.lit(1).alias("n"))
    # Posts at one time are 0 apart; each time but an hour's first also has the gap before it.
    gaps = (steps.select("user", F.inline(F.array(F.struct(F.lit(0).cast("long").alias("gap"), (F.col("n") - 1).alias("n")),
                                                  F.struct("gap", F.lit(1).cast("long").alias("n")))))
            .unionByName(between).where(F.col("gap").isNotNull() & (F.col("n") > 0))
            .groupBy("user", F.shiftright("gap", RANGE_BITS).alias("range"), "gap").agg(F.sum("n").alias("n")))

    days = hours.groupBy("user", F.floor(F.col("hour") / 24).alias("day")).agg(
        F.sum("n").alias("n"), F.collect_set(F.pmod("hour", F.lit(24))).alias("hours"))
    active = (days.groupBy("user").agg(F.sum("n").alias("posts"), F.max("n").alias("busiest_day"),
                                       F.size(F.array_distinct(F.flatten(F.collect_list("hours")))).alias("active_hours"))
              .where(F.col("posts") >= min_posts))
    return active.join(gap_figures(gaps), "user").select(
        "user", F.col("posts").cast("long"), "median_gap", "variation", F.col("active_hours").cast("int"), F.col("busiest_day").cast("long"))


def gap_figures(gaps: DataFrame) -> DataFrame:
    """``user, median_gap, variation`` from the number ``n`` of each different gap."""
    gap, n = F.col("gap").cast("double"), F.col("n")
    ranges = gaps.groupBy("user", "range").agg(F.sum("n").alias("n"), F.sum(gap * n).alias("total"))
    by_range = Window.partitionBy("user").orderBy("range")
    whole = Window.partitionBy("user")
    placed = ranges.select("user", "range", (F.sum("n").over(by_range) - n).alias("below"), F.sum("n").over(by_range).alias("upto"),
                           F.sum("n").over(whole).alias("gaps"), (F.sum("total").over(whole) / F.sum("n").over(whole)).alias("mean"))
    middle = placed.where((2 * F.col("below") < F.col("gaps")) & (2 * F.col("upto") >= F.col("gaps")))
    in_range = F.col("below") + F.sum("n").over(Window.partitionBy("user").orderBy("gap"))
    median = (gaps.join(middle.select("user", "range", "below", "gaps"), ["user", "range"]).withColumn("upto", in_range)
              .where(2 * F.col("upto") >= F.col("gaps")).groupBy("user").agg((F.min("gap") / SECOND).alias("median_gap")))
    mean = F.col("mean")
    spread = (gaps.join(middle.select("user", "mean"), "user").groupBy("user", "mean")
              .agg(F.sqrt(F.sum(n * (gap - mean) * (gap - mean)) / F.sum("n")).alias("deviation"))
              .select("user", F.when(mean > 0, F.col("deviation") / mean).alias("variation")))
    return median.join(spread, "user")


def weekly_top_hashtags(tweets: DataFrame, *, top: int = 20) -> DataFrame:
    """``week, rank, hashtag, users, previous_users``: the ``top`` hashtags of
    each week by the number of accounts using them.

    Weeks start on Monday.  ``previous_users`` is the number a week earlier, 0
    if nobody used the hashtag then.  Equal numbers are ordered by hashtag.
    """
    users = (authored(tweets).where(post_time().isNotNull())
             .select("user", F.trunc(utc_day(post_time()), "week").alias("week"), F.explode("Tweet.hashtagEntities.text").alias("raw"))
             .where(F.col("raw").isNotNull())
             .select("week", hashtag_of(F.col("raw")).alias(HASHTAG), "user").distinct()
             .groupBy("week", HASHTAG).agg(F.count(F.lit(1)).alias("users")))
    earlier = Window.partitionBy(HASHTAG).orderBy("week")
    follows = F.lag("week").over(earlier) == F.date_sub("week", 7)
    order = Window.partitionBy("week").orderBy(F.desc("users"), HASHTAG)
    return (users.withColumn("previous_users", F.when(follows, F.lag("users").over(earlier)).otherwise(0))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("week", "rank", HASHTAG, "users", "previous_users"))


# Plain SQL statements (DuckDB dialect) over a ``tweets`` view.
_TIMED = """
SELECT id_tweet, Tweet, regexp_replace(Tweet."user".screenName, '[^a-zA-Z0-9]', '', 'g') AS "user", coalesce(postDate, tweetDate) AS posted
FROM tweets WHERE Tweet."user" IS NOT NULL AND Tweet."user".screenName IS NOT NULL AND type_page IS NOT NULL
AND coalesce(postDate, tweetDate) IS NOT NULL
"""
POSTING_RHYTHM_SQL = f"""
WITH posts AS (SELECT "user", id_tweet, min(posted) AS posted FROM ({_TIMED}) GROUP BY 1, 2),
gaps AS (SELECT *, epoch_us(posted) - lag(epoch_us(posted)) OVER (PARTITION BY "user" ORDER BY posted) AS gap FROM posts),
days AS (SELECT "user", posted::DATE AS day, count(*) AS n FROM posts GROUP BY 1, 2),
busiest AS (SELECT "user", max(n)::BIGINT AS busiest_day FROM days GROUP BY 1)
SELECT "user", count(*)::BIGINT AS posts, list_sort(list(gap) FILTER (WHERE gap IS NOT NULL))[(count(gap) + 1) // 2] / 1e6::DOUBLE AS median_gap,
       stddev_pop(gap) / nullif(avg(gap), 0) AS variation, count(DISTINCT hour(posted))::INTEGER AS active_hours, busiest_day
FROM gaps JOIN busiest USING ("user") GROUP BY "user", busiest_day HAVING count(*) > 5
"""
WEEKLY_TOP_HASHTAGS_SQL = f"""
WITH uses AS (SELECT "user", date_trunc('week', posted)::DATE AS week, unnest(Tweet.hashtagEntities).text AS raw FROM ({_TIMED})),
counts AS (SELECT week, lower(raw) AS hashtag, count(DISTINCT "user")::BIGINT AS users FROM uses WHERE raw IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, (row_number() OVER (PARTITION BY week ORDER BY users DESC, hashtag))::INTEGER AS rank FROM counts)
SELECT r.week, r.rank, r.hashtag, r.users, coalesce(p.users, 0)::BIGINT AS previous_users
FROM ranked r LEFT JOIN counts p ON p.hashtag = r.hashtag AND p.week = r.week - 7 WHERE r.rank <= 20
"""
