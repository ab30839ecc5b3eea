"""Account leaning: how much of each account's posting links to misinformation.

One hash aggregation over the posts gives the polarity table (one row per
account and rounded friends-to-followers ratio).  Every later report reads
that small table, so the posts are scanned once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlens.functions import (
    complement_share,
    friends_followers_ratio,
    is_misinformation,
    share_percent,
)
from spreadlens.operators.posts import authored, hashtag_uses

POLARITY_COLUMNS = ["user", "misinformation", "information", "tweets", "friends_followers"]
TIERS = ("polarized", "likely_sources", "strong_sources")


def user_polarity(tweets: DataFrame) -> DataFrame:
    """Per (user, friends/followers ratio): posts and the share on each side.

    Repeated posts count each time.  Rows without a follower or friend count
    are skipped.  ``misinformation`` is the rounded share of posts labelled
    misinformation; ``information`` its rounded complement.  An account whose
    follower count changed appears once per ratio.
    """
    return polarity_from_counts(polarity_counts(tweets))


def polarity_counts(tweets: DataFrame) -> DataFrame:
    """``user, friends_followers, tweets, mis``: the additive state behind
    :func:`user_polarity` (also maintained incrementally by the stream)."""
    user = F.col("Tweet.user")
    rows = (
        authored(tweets)
        .where(user["followersCount"].isNotNull() & user["friendsCount"].isNotNull())
        .select(
            "user",
            friends_followers_ratio(user["friendsCount"], user["followersCount"]).alias("friends_followers"),
            is_misinformation(F.col("type_page")).alias("is_mis"),
        )
    )
    return rows.groupBy("user", "friends_followers").agg(
        F.count(F.lit(1)).alias("tweets"), F.count_if("is_mis").alias("mis"))


def polarity_from_counts(counts: DataFrame) -> DataFrame:
    """Rounded shares from post counts per (user, ratio)."""
    mis = share_percent(F.col("mis"), F.col("tweets"))
    return counts.select(
        "user",
        mis.alias("misinformation"),
        complement_share(mis).alias("information"),
        F.col("tweets").cast("long").alias("tweets"),
        "friends_followers",
    )


def _polarized(share_above: float, min_tweets: int):
    return (((F.col("misinformation") > share_above) | (F.col("information") > share_above))
            & (F.col("tweets") >= min_tweets))


def _by_tweets(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("tweets"), "user", "friends_followers")


def polarized_users(polarity: DataFrame, share_above: float = 75.0, min_tweets: int = 6) -> DataFrame:
    """Rows where one side exceeds ``share_above`` percent over at least
    ``min_tweets`` posts (strict: exactly 75% or 5 posts fail); most posts first."""
    return _by_tweets(polarity.where(_polarized(share_above, min_tweets)))


def likely_sources(polarity: DataFrame, ratio_below: float = 1.0, share_above: float = 75.0,
                   min_tweets: int = 6) -> DataFrame:
    """Polarized rows of accounts followed by more accounts than they follow."""
    return _by_tweets(polarity.where(_polarized(share_above, min_tweets)
                                     & (F.col("friends_followers") < ratio_below)))


def strong_sources(polarity: DataFrame, share_above: float = 75.0, min_tweets: int = 6) -> DataFrame:
    """Polarized rows whose rounded ratio is below 0.01, i.e. exactly 0."""
    return likely_sources(polarity, ratio_below=0.01, share_above=share_above, min_tweets=min_tweets)


def _tier_flags(share_above: float, min_tweets: int) -> dict:
    pol = _polarized(share_above, min_tweets)
    return {
        "polarized": pol,
        "likely_sources": pol & (F.col("friends_followers") < 1.0),
        "strong_sources": pol & (F.col("friends_followers") < 0.01),
    }


def polarity_summary(polarity: DataFrame, share_above: float = 75.0, min_tweets: int = 6) -> DataFrame:
    """Rows per tier and how many lean to each side, in one scan.

    Rows are counted, not people.  Always three rows; empty tiers give zeros.
    """
    flags = _tier_flags(share_above, min_tweets)
    aggs = []
    for tier, flag in flags.items():
        aggs += [
            F.count_if(flag).alias(f"{tier}_total"),
            F.count_if(flag & (F.col("misinformation") > share_above)).alias(f"{tier}_mis"),
            F.count_if(flag & (F.col("information") > share_above)).alias(f"{tier}_inf"),
        ]
    wide = polarity.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(t).alias("tier"), F.col(f"{t}_total").alias("total"),
                 F.col(f"{t}_mis").alias("misinformation"), F.col(f"{t}_inf").alias("information"))
        for t in TIERS
    ])).alias("row")
    return wide.select(stacked).select(
        "row.tier",
        F.col("row.total").cast("long").alias("total"),
        F.col("row.misinformation").cast("long").alias("misinformation"),
        F.col("row.information").cast("long").alias("information"),
    )


def polarity_tiers(polarity: DataFrame, share_above: float = 75.0, min_tweets: int = 6) -> DataFrame:
    """Every polarity row once per tier it belongs to, with a ``tier`` column.

    A strong source appears three times.  One pass: each row expands into
    the list of its tiers.  Ordered by tier, then most posts first.
    """
    flags = _tier_flags(share_above, min_tweets)
    tiers = F.filter(F.array(*[F.when(flag, F.lit(t)) for t, flag in flags.items()]),
                     lambda t: t.isNotNull())
    order = F.when(F.col("tier") == TIERS[0], 0).when(F.col("tier") == TIERS[1], 1).otherwise(2)
    return (
        polarity.select(F.explode(tiers).alias("tier"), *POLARITY_COLUMNS)
        .orderBy(order, F.desc("tweets"), "user", "friends_followers")
    )


def user_signs(polarity: DataFrame) -> DataFrame:
    """One sign per user: -1 if it leans to misinformation, else +1.

    Of a user's rows the one with the most posts decides, ties going to the
    larger ratio, so the choice does not depend on partition order.  A 50/50
    account is +1.
    """
    pick = polarity.groupBy("user").agg(
        F.max_by(F.struct("misinformation", "information"),
                 F.struct("tweets", "friends_followers")).alias("row"))
    sign = F.when(F.col("row.misinformation") > F.col("row.information"), -1).otherwise(1)
    return pick.select("user", sign.cast("int").alias("sign"))


def likely_source_hashtags(tweets: DataFrame, polarity: DataFrame) -> DataFrame:
    """Hashtags ranked by how many likely-source accounts use them.

    Uses are counted per (user, hashtag) before the join, so a prolific
    account is combined map-side and never skews the join.
    """
    sources = likely_sources(polarity).select("user").distinct()
    per_user = hashtag_uses(tweets).groupBy("user", "hashtag").agg(F.count(F.lit(1)).alias("uses"))
    return (
        per_user.join(sources, "user", "left_semi")
        .groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("likely_sources"), F.sum("uses").alias("uses"))
        .select("hashtag", F.col("likely_sources").cast("long"), F.col("uses").cast("long"))
        .orderBy(F.desc("likely_sources"), F.desc("uses"), "hashtag")
    )


def cross_source_users(tweets: DataFrame) -> DataFrame:
    """Accounts with posts on both sides, with their post count on each."""
    mis = is_misinformation(F.col("type_page"))
    return (
        authored(tweets)
        .groupBy("user")
        .agg(F.count_if(mis).alias("misinformation_tweets"),
             F.count_if(~mis).alias("information_tweets"))
        .where((F.col("misinformation_tweets") > 0) & (F.col("information_tweets") > 0))
        .select("user", F.col("misinformation_tweets").cast("long"),
                F.col("information_tweets").cast("long"))
    )


# Plain SQL statements (DuckDB dialect) over a ``tweets`` view: the same results
# stated directly, used by the tests as an independent check.

USER_POLARITY_SQL = """
WITH rows AS (
  SELECT regexp_replace(Tweet."user".screenName, '[^a-zA-Z0-9]', '', 'g') AS "user",
         CASE WHEN Tweet."user".followersCount <> 0
              THEN floor(Tweet."user".friendsCount::DOUBLE / Tweet."user".followersCount::DOUBLE
                         * 100::DOUBLE + 0.5::DOUBLE) / 100::DOUBLE
              WHEN Tweet."user".friendsCount > 0 THEN 9.223372036854776e16::DOUBLE
              WHEN Tweet."user".friendsCount < 0 THEN -9.223372036854776e16::DOUBLE
              ELSE 0::DOUBLE END AS friends_followers,
         lower(type_page) = 'misinformation' AS is_mis
  FROM tweets
  WHERE Tweet."user" IS NOT NULL AND Tweet."user".screenName IS NOT NULL AND type_page IS NOT NULL
    AND Tweet."user".followersCount IS NOT NULL AND Tweet."user".friendsCount IS NOT NULL
), counts AS (
  SELECT "user", friends_followers, count(*) AS tweets, count(*) FILTER (WHERE is_mis) AS mis
  FROM rows GROUP BY "user", friends_followers
), shares AS (
  SELECT *, floor(mis::DOUBLE / tweets::DOUBLE * 10000::DOUBLE + 0.5::DOUBLE) / 100::DOUBLE AS m
  FROM counts
)
SELECT "user", m AS misinformation,
       floor((100::DOUBLE - m) * 100::DOUBLE + 0.5::DOUBLE) / 100::DOUBLE AS information,
       tweets::BIGINT AS tweets, friends_followers
FROM shares
"""

_POLARIZED_WHERE = "(misinformation > 75 OR information > 75) AND tweets > 5"

POLARIZED_USERS_SQL = f"SELECT * FROM ({USER_POLARITY_SQL}) WHERE {_POLARIZED_WHERE}"

LIKELY_SOURCES_SQL = f"{POLARIZED_USERS_SQL} AND friends_followers < 1"

STRONG_SOURCES_SQL = f"{POLARIZED_USERS_SQL} AND friends_followers < 0.01"

POLARITY_SUMMARY_SQL = f"""
WITH p AS ({USER_POLARITY_SQL}),
tiers AS (
  SELECT 'polarized' AS tier, * FROM p WHERE {_POLARIZED_WHERE}
  UNION ALL SELECT 'likely_sources', * FROM p WHERE {_POLARIZED_WHERE} AND friends_followers < 1
  UNION ALL SELECT 'strong_sources', * FROM p WHERE {_POLARIZED_WHERE} AND friends_followers < 0.01
)
SELECT t.tier, count(x.tier)::BIGINT AS total,
       count(*) FILTER (WHERE x.misinformation > 75)::BIGINT AS misinformation,
       count(*) FILTER (WHERE x.information > 75)::BIGINT AS information
FROM (VALUES ('polarized'), ('likely_sources'), ('strong_sources')) t(tier)
LEFT JOIN tiers x ON x.tier = t.tier
GROUP BY t.tier
"""

POLARITY_TIERS_SQL = f"""
WITH p AS ({USER_POLARITY_SQL})
SELECT 'polarized' AS tier, * FROM p WHERE {_POLARIZED_WHERE}
UNION ALL SELECT 'likely_sources', * FROM p WHERE {_POLARIZED_WHERE} AND friends_followers < 1
UNION ALL SELECT 'strong_sources', * FROM p WHERE {_POLARIZED_WHERE} AND friends_followers < 0.01
"""

USER_SIGNS_SQL = f"""
SELECT "user", (CASE WHEN arg_max(misinformation > information, (tweets, friends_followers))
                     THEN -1 ELSE 1 END)::INTEGER AS sign
FROM ({USER_POLARITY_SQL}) GROUP BY "user"
"""

CROSS_SOURCE_USERS_SQL = """
SELECT regexp_replace(Tweet."user".screenName, '[^a-zA-Z0-9]', '', 'g') AS "user",
       count(*) FILTER (WHERE lower(type_page) = 'misinformation')::BIGINT AS misinformation_tweets,
       count(*) FILTER (WHERE lower(type_page) <> 'misinformation')::BIGINT AS information_tweets
FROM tweets
WHERE Tweet."user" IS NOT NULL AND Tweet."user".screenName IS NOT NULL AND type_page IS NOT NULL
GROUP BY 1
HAVING misinformation_tweets > 0 AND information_tweets > 0
"""

LIKELY_SOURCE_HASHTAGS_SQL = f"""
WITH src AS (SELECT DISTINCT "user" FROM ({LIKELY_SOURCES_SQL})),
uses AS (
  SELECT regexp_replace(Tweet."user".screenName, '[^a-zA-Z0-9]', '', 'g') AS "user",
         lower(unnest(Tweet.hashtagEntities).text) AS hashtag
  FROM tweets
  WHERE Tweet."user" IS NOT NULL AND Tweet."user".screenName IS NOT NULL AND type_page IS NOT NULL
)
SELECT hashtag, count(DISTINCT "user")::BIGINT AS likely_sources, count(*)::BIGINT AS uses
FROM uses WHERE hashtag IS NOT NULL AND "user" IN (SELECT "user" FROM src)
GROUP BY hashtag
"""
