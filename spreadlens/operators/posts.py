"""Row selection and unnesting shared by the account-level analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlens.functions import clean_name

HASHTAG = "hashtag"
MENTION = "mention"


def authored(tweets: DataFrame) -> DataFrame:
    """Posts with a known author and label, plus ``user`` (the cleaned handle).

    Rows whose ``Tweet.user``, ``Tweet.user.screenName`` or ``type_page`` is
    null are dropped.  ``a_b`` and ``ab`` become one user, ``Ab`` another.
    """
    return (
        tweets
        .where(F.col("Tweet.user").isNotNull()
               & F.col("Tweet.user.screenName").isNotNull()
               & F.col("type_page").isNotNull())
        .withColumn("user", clean_name(F.col("Tweet.user.screenName")))
    )


def hashtag_of(raw_text):
    """A hashtag as grouped: the raw text lower-cased, nothing removed."""
    return F.lower(raw_text)


def mention_of(raw_name):
    """A mention as grouped: the handle reduced to ASCII letters and digits."""
    return clean_name(raw_name)


def hashtag_uses(tweets: DataFrame) -> DataFrame:
    """One row per hashtag occurrence: ``id_tweet, user, hashtag``."""
    return (
        authored(tweets)
        .select("id_tweet", "user", F.explode(F.col("Tweet.hashtagEntities.text")).alias("raw"))
        .where(F.col("raw").isNotNull())
        .select("id_tweet", "user", hashtag_of(F.col("raw")).alias(HASHTAG))
    )


def mention_uses(tweets: DataFrame) -> DataFrame:
    """One row per mention occurrence: ``id_tweet, user, mention``."""
    return (
        authored(tweets)
        .select("id_tweet", "user",
                F.explode(F.col("Tweet.userMentionEntities.screenName")).alias("raw"))
        .where(F.col("raw").isNotNull())
        .select("id_tweet", "user", mention_of(F.col("raw")).alias(MENTION))
    )


def entity_occurrences(tweets: DataFrame) -> DataFrame:
    """The author-entity edge list behind groups and reuse profiles.

    One row per hashtag or mention occurrence: ``id_tweet, user, kind,
    entity``.  A repeated post repeats its rows; an entity used twice in one
    post gives two rows; null arrays give none.
    """
    posts = authored(tweets)
    tagged = posts.select(
        "id_tweet", "user",
        F.explode(F.concat(
            F.transform(F.coalesce(F.col("Tweet.hashtagEntities.text"), F.array()),
                        lambda t: F.struct(F.lit(HASHTAG).alias("kind"), hashtag_of(t).alias("entity"),
                                           t.isNull().alias("missing"))),
            F.transform(F.coalesce(F.col("Tweet.userMentionEntities.screenName"), F.array()),
                        lambda m: F.struct(F.lit(MENTION).alias("kind"), mention_of(m).alias("entity"),
                                           m.isNull().alias("missing"))),
        )).alias("e"),
    )
    return tagged.where(~F.col("e.missing")).select(
        "id_tweet", "user", F.col("e.kind").alias("kind"), F.col("e.entity").alias("entity"))


def user_name_collisions(tweets: DataFrame) -> DataFrame:
    """Cleaned names that stand for two or more raw handles.

    ``raw_names`` are the distinct raw handles (sorted), ``accounts`` the
    distinct non-null author ids and ``tweets`` the rows behind the name.
    Aggregated per (name, handle, id) first so a prolific account is
    combined map-side before the shuffle.
    """
    per_handle = (
        authored(tweets)
        .groupBy("user", F.col("Tweet.user.screenName").alias("raw"), F.col("Tweet.user.id").alias("uid"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_handle.groupBy("user")
        .agg(F.sort_array(F.collect_set("raw")).alias("raw_names"),
             F.count_distinct("uid").alias("accounts"),
             F.sum("n").alias("tweets"))
        .where(F.size("raw_names") >= 2)
        .select("user", "raw_names", F.col("accounts").cast("long"), F.col("tweets").cast("long"))
    )


def handle_changes(tweets: DataFrame) -> DataFrame:
    """Accounts (numeric author id) seen under two or more raw handles.

    The other side of :func:`user_name_collisions`: analyses keyed by the
    cleaned handle split such an account into several users.  ``handles``
    are the distinct raw handles, sorted; ``first_seen``/``last_seen`` span
    the posts' dates (post date, else the older date field); ``tweets``
    counts the rows.  Pre-aggregated per (id, handle) before the shuffle.
    """
    when = F.coalesce(F.col("postDate"), F.col("tweetDate"))
    per_handle = (
        tweets.where(F.col("Tweet.user.id").isNotNull() & F.col("Tweet.user.screenName").isNotNull())
        .groupBy(F.col("Tweet.user.id").alias("account_id"), F.col("Tweet.user.screenName").alias("handle"))
        .agg(F.count(F.lit(1)).alias("n"), F.min(when).alias("first"), F.max(when).alias("last"))
    )
    return (
        per_handle.groupBy("account_id")
        .agg(F.sort_array(F.collect_list("handle")).alias("handles"), F.min("first").alias("first_seen"),
             F.max("last").alias("last_seen"), F.sum("n").cast("long").alias("tweets"))
        .where(F.size("handles") >= 2)
    )


_USER = """regexp_replace(Tweet."user".screenName, '[^a-zA-Z0-9]', '', 'g')"""
_AUTHORED = """FROM tweets WHERE Tweet."user" IS NOT NULL AND Tweet."user".screenName IS NOT NULL
AND type_page IS NOT NULL"""

# Plain SQL statements (DuckDB dialect) over a ``tweets`` view.
ENTITY_OCCURRENCES_SQL = f"""
SELECT id_tweet, "user", 'hashtag' AS kind, lower(h) AS entity FROM (
  SELECT id_tweet, {_USER} AS "user", unnest(Tweet.hashtagEntities).text AS h {_AUTHORED})
WHERE h IS NOT NULL
UNION ALL
SELECT id_tweet, "user", 'mention', regexp_replace(m, '[^a-zA-Z0-9]', '', 'g') FROM (
  SELECT id_tweet, {_USER} AS "user", unnest(Tweet.userMentionEntities).screenName AS m {_AUTHORED})
WHERE m IS NOT NULL
"""
USER_NAME_COLLISIONS_SQL = f"""
SELECT {_USER} AS "user", list_sort(list(DISTINCT Tweet."user".screenName)) AS raw_names,
       count(DISTINCT Tweet."user".id)::BIGINT AS accounts, count(*)::BIGINT AS tweets
{_AUTHORED} GROUP BY 1 HAVING count(DISTINCT Tweet."user".screenName) >= 2
"""
HANDLE_CHANGES_SQL = """
SELECT Tweet."user".id AS account_id, list_sort(list(DISTINCT Tweet."user".screenName)) AS handles,
       min(coalesce(postDate, tweetDate)) AS first_seen, max(coalesce(postDate, tweetDate)) AS last_seen,
       count(*)::BIGINT AS tweets
FROM tweets WHERE Tweet."user".id IS NOT NULL AND Tweet."user".screenName IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT Tweet."user".screenName) >= 2
"""
