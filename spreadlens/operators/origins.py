"""Who started it: the first accounts behind a hashtag or a copied message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlens.operators.groups import MIN_GROUP_USERS
from spreadlens.operators.polarity import USER_SIGNS_SQL
from spreadlens.operators.posts import HASHTAG, authored, hashtag_of
from spreadlens.sources.workspace import materialize

#: Words that don't belong to a message's own text start with one of these.
NOT_TEXT = ("#", "@", "http://", "https://")


def post_time() -> Column:
    """When a post was made: its post date, else the older date field."""
    return F.coalesce("postDate", "tweetDate")


def hashtag_origins(tweets: DataFrame, signs: DataFrame, *, min_users: int = MIN_GROUP_USERS) -> DataFrame:
    """``hashtag, first_used, caught_on, early_users, sign_sum, polarity`` for
    every hashtag with at least ``min_users`` users at a known time.

    A hashtag caught on when its ``min_users``-th user joined; whoever joined by
    then is an early user, those who joined at that very moment included.
    ``sign_sum`` adds up their leanings.  The rank limit is applied before the
    shuffle as well, so only the earliest users of each task travel.
    """
    joined = (authored(tweets).where(post_time().isNotNull())
              .select("user", post_time().alias("at"), F.explode("Tweet.hashtagEntities.text").alias("raw")).where(F.col("raw").isNotNull())
              .groupBy(hashtag_of(F.col("raw")).alias(HASHTAG), "user").agg(F.min("at").alias("at")))
    early = (joined.withColumn("place", F.rank().over(Window.partitionBy(HASHTAG).orderBy("at")))
             .where(F.col("place") <= min_users).join(signs, "user", "left"))
    sign_sum = F.sum(F.coalesce("sign", F.lit(0))).cast("long")
    return (early.groupBy(HASHTAG)
            .agg(F.min("at").alias("first_used"), F.max("at").alias("caught_on"), F.sort_array(F.collect_list("user")).alias("early_users"),
                 sign_sum.alias("sign_sum"))
            .where(F.size("early_users") >= min_users)
            .withColumn("polarity", F.when(F.col("sign_sum") > 0, "information").otherwise("misinformation")))


def message_of(text: Column) -> Column:
    """A post's own words in lower case with single spaces between them;
    hashtags, mentions and links are left out."""
    own = lambda word: (word != "") & ~F.greatest(*[F.startswith(word, F.lit(p)) for p in NOT_TEXT])
    return F.array_join(F.filter(F.split(F.lower(text), r"[ \t\r\n]+"), own), " ")


def copied_messages(tweets: DataFrame) -> DataFrame:
    """``message, users, posts, first_posted, first_users`` for every message
    that at least two accounts posted.

    Messages are grouped by a 128-bit hash.  Only those found to be copied are
    read again with their text, so texts that one account wrote never travel.
    ``first_users`` are all accounts that posted it at the earliest time; the
    list is empty if no copy has a time.
    """
    message = F.col("message")
    key = F.struct(F.xxhash64(message).alias("a"), F.xxhash64(F.lit(1), message).alias("b"))
    posts = authored(tweets).select("id_tweet", "user", post_time().alias("at"), message_of(F.col("Tweet.text")).alias("message")).where(message != "")
    uses = materialize(posts.select(key.alias("key"), "user", "id_tweet", "at"), "messages")

    first_use = uses.groupBy("key", "user").agg(F.min("at").alias("at"))
    copied = materialize(first_use.groupBy("key").agg(F.count(F.lit(1)).alias("users"), F.min("at").alias("first_posted"))
                         .where(F.col("users") > 1), "copied")
    first = (first_use.join(copied, "key").where(F.col("at") == F.col("first_posted"))
             .groupBy("key").agg(F.sort_array(F.collect_list("user")).alias("first_users")))
    counts = uses.join(copied, "key", "left_semi").select("key", "id_tweet").distinct().groupBy("key").agg(F.count(F.lit(1)).alias("posts"))
    texts = posts.select(key.alias("key"), "message").join(copied, "key", "left_semi").distinct()
    none = F.array().cast("array<string>")
    return (texts.join(copied, "key").join(counts, "key").join(first, "key", "left")
            .select("message", F.col("users").cast("long"), F.col("posts").cast("long"), "first_posted",
                    F.coalesce("first_users", none).alias("first_users")))


# Plain SQL statements (DuckDB dialect) over a ``tweets`` view.
_TIMED = """
SELECT id_tweet, Tweet, regexp_replace(Tweet."user".screenName, '[^a-zA-Z0-9]', '', 'g') AS "user", coalesce(postDate, tweetDate) AS posted
FROM tweets WHERE Tweet."user" IS NOT NULL AND Tweet."user".screenName IS NOT NULL AND type_page IS NOT NULL
"""
HASHTAG_ORIGINS_SQL = f"""
WITH uses AS (SELECT "user", posted, unnest(Tweet.hashtagEntities).text AS raw FROM ({_TIMED}) WHERE posted IS NOT NULL),
joined AS (SELECT lower(raw) AS hashtag, "user", min(posted) AS posted FROM uses WHERE raw IS NOT NULL GROUP BY 1, 2),
sixth AS (SELECT hashtag, list_sort(list(posted))[6] AS caught_on, min(posted) AS first_used FROM joined GROUP BY 1 HAVING count(*) > 5)
SELECT hashtag, first_used, caught_on, list_sort(list("user")) AS early_users, sum(coalesce(sign, 0))::BIGINT AS sign_sum,
       CASE WHEN sum(coalesce(sign, 0)) > 0 THEN 'information' ELSE 'misinformation' END AS polarity
FROM joined JOIN sixth USING (hashtag) LEFT JOIN ({USER_SIGNS_SQL}) USING ("user")
WHERE posted <= caught_on GROUP BY 1, 2, 3
"""
COPIED_MESSAGES_SQL = f"""
WITH uses AS (
  SELECT id_tweet, "user", posted, array_to_string(list_filter(regexp_split_to_array(lower(Tweet.text), '[ \\t\\r\\n]+'),
         lambda w: w <> '' AND NOT regexp_matches(w, '^(#|@|https?://)')), ' ') AS message
  FROM ({_TIMED}) WHERE Tweet.text IS NOT NULL),
found AS (SELECT message, count(DISTINCT "user")::BIGINT AS users, count(DISTINCT id_tweet)::BIGINT AS posts, min(posted) AS first_posted
          FROM uses WHERE message <> '' GROUP BY 1 HAVING count(DISTINCT "user") > 1)
SELECT message, users, posts, first_posted,
       coalesce(list_sort(list(DISTINCT "user") FILTER (WHERE posted = first_posted)), []) AS first_users
FROM found JOIN uses USING (message) GROUP BY 1, 2, 3, 4
"""
