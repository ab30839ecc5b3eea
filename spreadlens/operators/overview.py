"""What all analyses say about each account, in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlens.operators.communities import MERGED_COMMUNITIES_SQL
from spreadlens.operators.polarity import LIKELY_SOURCES_SQL, USER_SIGNS_SQL, likely_sources, user_signs
from spreadlens.operators.posts import ENTITY_OCCURRENCES_SQL, authored
from spreadlens.operators.reuse import SUSPECTED_BOT_USERS_SQL, suspected_bots


def account_overview(tweets: DataFrame, polarity: DataFrame, profiles: DataFrame, merged: DataFrame, influence: DataFrame) -> DataFrame:
    """``user, posts, sign, likely_source, bot_threshold, communities,
    mentioned_by, influence`` for every account with a labelled post.

    ``sign`` and ``bot_threshold`` are 0 for an account without a leaning or
    below every reuse threshold, ``influence`` is null for one outside the
    network of mentions.  Every table is reduced to one narrow row per account
    before it is joined, so a busy account is one row on both sides.
    """
    posts = authored(tweets).select("user", "id_tweet").distinct().groupBy("user").agg(F.count(F.lit(1)).alias("posts"))
    sources = likely_sources(polarity).select("user").distinct().withColumn("likely_source", F.lit(True))
    bots = suspected_bots(profiles).groupBy("user").agg(F.max("threshold").alias("bot_threshold"))
    communities = merged.select(F.explode("users").alias("user")).groupBy("user").agg(F.count(F.lit(1)).alias("communities"))
    facts = influence.select("user", "mentioned_by", F.col("rank").alias("influence"))
    row = posts
    for table in (user_signs(polarity), sources, bots, communities, facts):
        row = row.join(table, "user", "left")
    return row.select("user", "posts", *[F.coalesce(name, F.lit(default)).cast(kind).alias(name) for name, default, kind in (
        ("sign", 0, "int"), ("likely_source", False, "boolean"), ("bot_threshold", 0, "int"), ("communities", 0, "long"),
        ("mentioned_by", 0, "long"))], "influence")


# Plain SQL statement (DuckDB dialect) over a ``tweets`` view: all columns but ``influence``.
ACCOUNT_FACTS_SQL = f"""
WITH posts AS (
  SELECT regexp_replace(Tweet."user".screenName, '[^a-zA-Z0-9]', '', 'g') AS "user", count(DISTINCT id_tweet)::BIGINT AS posts FROM tweets
  WHERE Tweet."user" IS NOT NULL AND Tweet."user".screenName IS NOT NULL AND type_page IS NOT NULL GROUP BY 1),
sources AS (SELECT DISTINCT "user", true AS likely_source FROM ({LIKELY_SOURCES_SQL})),
bots AS (SELECT "user", max(threshold) AS bot_threshold FROM ({SUSPECTED_BOT_USERS_SQL}) GROUP BY 1),
members AS (SELECT u AS "user", count(*) AS communities FROM (SELECT unnest(users) AS u FROM ({MERGED_COMMUNITIES_SQL})) GROUP BY 1),
mentioned AS (SELECT entity AS "user", count(DISTINCT "user") AS mentioned_by FROM ({ENTITY_OCCURRENCES_SQL})
              WHERE kind = 'mention' AND entity <> "user" GROUP BY 1)
SELECT "user", posts, coalesce(sign, 0)::INTEGER AS sign, coalesce(likely_source, false) AS likely_source,
       coalesce(bot_threshold, 0)::INTEGER AS bot_threshold, coalesce(communities, 0)::BIGINT AS communities,
       coalesce(mentioned_by, 0)::BIGINT AS mentioned_by
FROM posts LEFT JOIN ({USER_SIGNS_SQL}) USING ("user") LEFT JOIN sources USING ("user") LEFT JOIN bots USING ("user")
LEFT JOIN members USING ("user") LEFT JOIN mentioned USING ("user")
"""
