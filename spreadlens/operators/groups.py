"""Hashtag and mention groups: which accounts used each entity.

Work is done on distinct ``(entity, user)`` edges, de-duplicated map-side,
so a prolific account's thousands of posts with one hashtag shrink to one
edge before any shuffle.  Arrays are assembled last; the long form is
offered for entities whose audience is too large for one array.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlens.functions import signed_floor_percent
from spreadlens.operators.posts import HASHTAG, MENTION, hashtag_uses, mention_uses
from spreadlens.operators.vocabulary import sketch_estimate

#: A group needs more than five distinct users.
MIN_GROUP_USERS = 6


def entity_edges(tweets: DataFrame, kind: str) -> DataFrame:
    """Distinct ``(<kind>, user)`` edges, kind ``hashtag`` or ``mention``."""
    uses = hashtag_uses(tweets) if kind == HASHTAG else mention_uses(tweets)
    return uses.select(kind, "user").distinct()


def groups_from_edges(edges: DataFrame, kind: str, min_users: int = MIN_GROUP_USERS) -> DataFrame:
    """``<kind>, size, users`` for entities with at least ``min_users`` users,
    largest first; ``users`` sorted in binary order."""
    return (
        edges.groupBy(kind)
        .agg(F.sort_array(F.collect_list("user")).alias("users"))
        .withColumn("size", F.size("users").cast("long"))
        .where(F.col("size") >= min_users)
        .select(kind, "size", "users")
        .orderBy(F.desc("size"), kind)
    )


def members_from_edges(edges: DataFrame, kind: str, min_users: int = MIN_GROUP_USERS) -> DataFrame:
    """Long form of the groups: ``<kind>, user, size``, one row per member.

    Group sizes are counted with a partial aggregation and joined back;
    a very large group's edges are split across tasks by the adaptive skew
    join rather than sorted in one.
    """
    sizes = (edges.groupBy(kind).agg(F.count(F.lit(1)).cast("long").alias("size"))
             .where(F.col("size") >= min_users))
    return edges.join(sizes, kind).select(kind, "user", "size")


def hashtag_groups(tweets: DataFrame, min_users: int = MIN_GROUP_USERS) -> DataFrame:
    """Per lower-cased hashtag, the accounts that used it (more than five)."""
    return groups_from_edges(entity_edges(tweets, HASHTAG), HASHTAG, min_users)


def mention_groups(tweets: DataFrame, min_users: int = MIN_GROUP_USERS) -> DataFrame:
    """Per cleaned mentioned handle, the accounts that mentioned it (more than five)."""
    return groups_from_edges(entity_edges(tweets, MENTION), MENTION, min_users)


def hashtag_group_members(tweets: DataFrame, min_users: int = MIN_GROUP_USERS) -> DataFrame:
    return members_from_edges(entity_edges(tweets, HASHTAG), HASHTAG, min_users)


def mention_group_members(tweets: DataFrame, min_users: int = MIN_GROUP_USERS) -> DataFrame:
    return members_from_edges(entity_edges(tweets, MENTION), MENTION, min_users)


def group_leaning(members: DataFrame, signs: DataFrame, kind: str) -> DataFrame:
    """Summed member signs per group (0 for a member with no sign).

    ``polarity`` is ``information`` when the sum is positive, otherwise
    ``misinformation`` (a tie leans to misinformation); ``polarity_value``
    is the floored signed percentage.
    """
    summed = (
        members.join(signs, "user", "left")
        .groupBy(kind, "size")
        .agg(F.sum(F.coalesce(F.col("sign"), F.lit(0))).cast("long").alias("sign_sum"))
    )
    return summed.select(
        kind, "size", "sign_sum",
        F.when(F.col("sign_sum") > 0, "information").otherwise("misinformation").alias("polarity"),
        signed_floor_percent(F.col("sign_sum"), F.col("size")).alias("polarity_value"),
    )


def approx_users_per_hashtag(tweets: DataFrame) -> DataFrame:
    """Estimated distinct users per lower-cased hashtag, from HLL sketches."""
    return hashtag_uses(tweets).groupBy(HASHTAG).agg(sketch_estimate(F.col("user")).alias("users"))


_USER = """regexp_replace(Tweet."user".screenName, '[^a-zA-Z0-9]', '', 'g')"""
_AUTHORED = """FROM tweets WHERE Tweet."user" IS NOT NULL AND Tweet."user".screenName IS NOT NULL
AND type_page IS NOT NULL"""

# Plain SQL statements (DuckDB dialect) over a ``tweets`` view.
HASHTAG_EDGES_SQL = f"""
SELECT DISTINCT hashtag, "user" FROM (
  SELECT {_USER} AS "user", lower(unnest(Tweet.hashtagEntities).text) AS hashtag {_AUTHORED})
WHERE hashtag IS NOT NULL
"""
MENTION_EDGES_SQL = f"""
SELECT DISTINCT regexp_replace(m, '[^a-zA-Z0-9]', '', 'g') AS mention, "user" FROM (
  SELECT {_USER} AS "user", unnest(Tweet.userMentionEntities).screenName AS m {_AUTHORED})
WHERE m IS NOT NULL
"""
HASHTAG_GROUPS_SQL = f"""
SELECT hashtag, count(*)::BIGINT AS size, list_sort(list("user")) AS users
FROM ({HASHTAG_EDGES_SQL}) GROUP BY hashtag HAVING count(*) > 5
"""
MENTION_GROUPS_SQL = f"""
SELECT mention, count(*)::BIGINT AS size, list_sort(list("user")) AS users
FROM ({MENTION_EDGES_SQL}) GROUP BY mention HAVING count(*) > 5
"""
HASHTAG_GROUP_MEMBERS_SQL = f"""
SELECT hashtag, unnest(users) AS "user", size FROM ({HASHTAG_GROUPS_SQL})
"""
MENTION_GROUP_MEMBERS_SQL = f"""
SELECT mention, unnest(users) AS "user", size FROM ({MENTION_GROUPS_SQL})
"""


def leaning_sql(members_sql: str, signs_sql: str, kind: str) -> str:
    return f"""
    SELECT m.{kind}, m.size, sum(coalesce(s.sign, 0))::BIGINT AS sign_sum,
           CASE WHEN sum(coalesce(s.sign, 0)) > 0 THEN 'information' ELSE 'misinformation' END AS polarity,
           floor(sum(coalesce(s.sign, 0))::DOUBLE / m.size::DOUBLE * 10000::DOUBLE) / 100::DOUBLE
             AS polarity_value
    FROM ({members_sql}) m LEFT JOIN ({signs_sql}) s ON s."user" = m."user"
    GROUP BY m.{kind}, m.size
    """


from spreadlens.operators.polarity import USER_SIGNS_SQL

HASHTAG_LEANING_SQL = leaning_sql(HASHTAG_GROUP_MEMBERS_SQL, USER_SIGNS_SQL, "hashtag")
MENTION_LEANING_SQL = leaning_sql(MENTION_GROUP_MEMBERS_SQL, USER_SIGNS_SQL, "mention")
