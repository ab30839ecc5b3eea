"""Communities: hashtags (or mentions) used by nearly the same accounts.

For each eligible group that has at least one partner passing the 80% test
(as the smaller or equal side), the community's labels are that *anchor*
and its direct partners and its users are the anchor's users only -- there
is no closure across pairs.  Identical (labels, users) rows collapse.  The
leaning is the sum of the members' signs.

Hashtag and mention communities of equal leaning whose memberships pass the
same test are then merged: keyed by the smaller side's users (the hashtag
side on a tie), their labels are unioned with ``#`` and ``@`` prefixes.

Everything runs on long ``(id, user)`` rows; arrays are built last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadlens.functions import round_half_up, signed_floor_percent
from spreadlens.functions.expressions import ASCII_ALNUM_NAME
from spreadlens.operators.overlap import containment_pairs
from spreadlens.sources.workspace import materialize

#: Users of large communities that one part of the matching pairs lists in all.
USERS_PER_PART = 20_000_000
LABEL_PREFIX = {"hashtag": "#", "mention": "@"}


def eligible_members(members: DataFrame, kind: str) -> DataFrame:
    """Group members whose entity name is only ASCII letters and digits."""
    return members.where(F.col(kind).rlike(ASCII_ALNUM_NAME))


def overlap_pairs(members: DataFrame, kind: str, boundary: str = "float") -> DataFrame:
    """Ordered pairs ``(anchor, partner)`` of different eligible groups with
    ``anchor_size <= partner_size`` where the anchor's users lie at least 80%
    inside the partner's; at equal sizes both orders appear.

    ``members`` is the long form ``<kind>, user, size`` of the groups.
    """
    m = eligible_members(members, kind)
    small = m.select(F.col(kind).alias("sid"), "user", F.col("size").alias("ssize"))
    large = m.select(F.col(kind).alias("lid"), "user", F.col("size").alias("lsize"))
    pairs = containment_pairs(small, large, exclude_same=True, boundary=boundary)
    return pairs.select(
        F.col("sid").alias("anchor"), F.col("lid").alias("partner"),
        F.col("ssize").alias("anchor_size"), F.col("lsize").alias("partner_size"), "overlap")


def _leaning(sign_sum, size):
    return (F.when(sign_sum > 0, "information").otherwise("misinformation"),
            signed_floor_percent(sign_sum, size))


def communities(members: DataFrame, pairs: DataFrame, signs: DataFrame, kind: str) -> DataFrame:
    """Communities from overlap ``pairs`` over the groups' long form.

    Returns ``<kind>s, users, size, polarity, polarity_value``.  Members
    without a sign count 0; a positive sum is ``information``, anything else
    ``misinformation``.
    """
    labels_col = f"{kind}s"
    labels = pairs.groupBy("anchor").agg(
        F.sort_array(F.array_union(F.array(F.col("anchor")), F.collect_set("partner"))).alias(labels_col))
    anchors = pairs.select(F.col("anchor").alias(kind)).distinct()
    per_anchor = (
        members.join(anchors, kind, "left_semi")
        .join(signs, "user", "left")
        .groupBy(F.col(kind).alias("anchor"))
        .agg(F.sort_array(F.collect_list("user")).alias("users"),
             F.sum(F.coalesce(F.col("sign"), F.lit(0))).cast("long").alias("sign_sum"))
        .join(labels, "anchor")
    )
    collapsed = (
        per_anchor.groupBy(labels_col, "users")
        .agg(F.first("sign_sum").alias("sign_sum"))
        .withColumn("size", F.size("users").cast("long"))
    )
    polarity, value = _leaning(F.col("sign_sum"), F.col("size"))
    return collapsed.select(labels_col, "users", "size", polarity.alias("polarity"),
                            value.alias("polarity_value"))


def community_id(*cols) -> F.Column:
    """A content-derived id: stable across recomputation, unlike row ids."""
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def _community_members(df: DataFrame, labels_col: str, prefix: str, side: str) -> tuple[DataFrame, DataFrame]:
    tagged = df.select(
        community_id(F.col(labels_col), F.col("users")).alias(f"{side}id"),
        F.col(labels_col).alias(f"{side}_raw"),
        F.transform(F.col(labels_col), lambda x: F.concat(F.lit(prefix), x)).alias(f"{side}_labels"),
        F.col("users").alias(f"{side}_users"),
        community_id(F.col("users")).alias(f"{side}_ukey"),
        "size", "polarity")
    long = tagged.select(F.col(f"{side}id"), F.explode(f"{side}_users").alias("user"), "size", "polarity")
    return tagged, long


def _matching_pairs(h_long: DataFrame, m_long: DataFrame, boundary: str) -> DataFrame:
    """``hid, mid, overlap, hashtag_side`` for matching community pairs;
    ``hashtag_side`` tells whether the hashtag community is the smaller
    (or equal) one."""
    h_small = h_long.select(F.col("hid").alias("sid"), "user", F.col("size").alias("ssize"), "polarity")
    h_large = h_long.select(F.col("hid").alias("lid"), "user", F.col("size").alias("lsize"), "polarity")
    m_small = m_long.select(F.col("mid").alias("sid"), "user", F.col("size").alias("ssize"), "polarity")
    m_large = m_long.select(F.col("mid").alias("lid"), "user", F.col("size").alias("lsize"), "polarity")
    hashtag_smaller = containment_pairs(h_small, m_large, keys=("polarity",), boundary=boundary).select(
        F.col("sid").alias("hid"), F.col("lid").alias("mid"), "overlap", F.lit(True).alias("hashtag_side"))
    mention_smaller = containment_pairs(m_small, h_large, keys=("polarity",), strictly_larger=True,
                                        boundary=boundary).select(
        F.col("lid").alias("hid"), F.col("sid").alias("mid"), "overlap", F.lit(False).alias("hashtag_side"))
    return hashtag_smaller.unionByName(mention_smaller)


def overlap_pair_rows(hashtag_c: DataFrame, mention_c: DataFrame, boundary: str = "float") -> DataFrame:
    """Hashtag and mention communities of equal polarity whose memberships
    pass the 80% test relative to the smaller (the hashtag side on a tie):
    ``hashtags, hashtag_users, mentions, mention_users, polarity, overlap``."""
    h, h_long = _community_members(hashtag_c, "hashtags", "#", "h")
    m, m_long = _community_members(mention_c, "mentions", "@", "m")
    pairs = materialize(_matching_pairs(h_long, m_long, boundary), "matching-communities")
    h = h.select("hid", F.col("h_raw").alias("hashtags"), F.col("h_users").alias("hashtag_users"), "size", "polarity")
    m = m.select("mid", F.col("m_raw").alias("mentions"), F.col("m_users").alias("mention_users"), "size", "polarity")
    columns = ["hashtags", "hashtag_users", "mentions", "mention_users", "polarity", "overlap"]
    return (_with_both_sides(pairs.where("hashtag_side"), h, "hid", m, "mid").select(columns)
            .unionByName(_with_both_sides(pairs.where(~F.col("hashtag_side")), m, "mid", h, "hid").select(columns)))


def _with_both_sides(pairs: DataFrame, small: DataFrame, small_id: str, large: DataFrame, large_id: str) -> DataFrame:
    """``pairs`` with the columns of both communities.

    The smaller community, which is hardly longer than the overlap, joins first
    and is all that travels with a pair.  A large community can match thousands
    of small ones, so it is sent once per :data:`USERS_PER_PART` users to
    write, not once per pair, and no task writes all of its pairs.
    """
    parts = (pairs.groupBy(large_id).agg(F.count(F.lit(1)).alias("n")).join(large.select(large_id, "size"), large_id)
             .select(large_id, F.ceil(F.col("n") * F.col("size") / USERS_PER_PART).cast("int").alias("parts")))
    n_parts = parts.agg(F.coalesce(F.sum("parts"), F.lit(1))).first()[0]
    narrow = (pairs.join(parts, large_id).withColumn("part", F.pmod(F.xxhash64(small_id), F.col("parts")).cast("int"))
              .drop("parts").join(small.drop("size", "polarity"), small_id).repartition(n_parts, large_id, "part"))
    wide = large.drop("size").join(parts, large_id).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    return narrow.join(wide, [large_id, "part"])


def merged_communities(hashtag_c: DataFrame, mention_c: DataFrame, boundary: str = "float") -> DataFrame:
    """One row per distinct (smaller side's users, polarity) over all
    matching pairs, labelled with the union of both sides' prefixed labels.

    Labels are unioned per pair, so one pair's labels never leak into
    another's.  Pairs carry only ids and a SHA-256 key of the smaller member
    set; labels are joined to the distinct communities behind each key, and
    each merged community's member array once at the end.  Returns
    ``hashtags_mentions, users, size, polarity``.
    """
    h, h_long = _community_members(hashtag_c, "hashtags", "#", "h")
    m, m_long = _community_members(mention_c, "mentions", "@", "m")
    pairs = (
        _matching_pairs(h_long, m_long, boundary)
        .join(h.select("hid", "h_ukey", "polarity"), "hid")
        .join(m.select("mid", "m_ukey"), "mid")
        .select(F.when(F.col("hashtag_side"), F.col("h_ukey")).otherwise(F.col("m_ukey")).alias("ukey"),
                "polarity", F.explode(F.array("hid", "mid")).alias("cid")).distinct()
    )
    side_labels = (h.select(F.col("hid").alias("cid"), F.explode("h_labels").alias("label"))
                   .unionByName(m.select(F.col("mid").alias("cid"), F.explode("m_labels").alias("label"))))
    labels = (pairs.join(side_labels, "cid").groupBy("ukey", "polarity")
              .agg(F.sort_array(F.collect_set("label")).alias("hashtags_mentions")))
    users = (h.select(F.col("h_ukey").alias("ukey"), F.col("h_users").alias("users"))
             .unionByName(m.select(F.col("m_ukey").alias("ukey"), F.col("m_users").alias("users")))
             .join(labels.select("ukey").distinct(), "ukey", "left_semi")
             .dropDuplicates(["ukey"]))
    return labels.join(users, "ukey").select(
        "hashtags_mentions", "users", F.size("users").cast("long").alias("size"), "polarity")


def top_communities(merged: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest distinct (size, labels, polarity) rows, ranked.

    De-duplicates first, then takes a per-partition top-n merged on one
    task (at most ``n`` rows per partition travel), then numbers them.
    """
    order = [F.desc("size"), F.asc("hashtags_mentions"), F.asc("polarity")]
    top = merged.select("size", "hashtags_mentions", "polarity").distinct().orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "size", "hashtags_mentions", "polarity")


def community_bot_share(merged: DataFrame, bot_users: DataFrame) -> DataFrame:
    """Per merged community: members that are suspected bots and their
    share, rounded half-up to two places."""
    keyed = merged.withColumn("cid", community_id(F.col("users"), F.col("polarity")))
    members = keyed.select("cid", F.explode("users").alias("user"))
    bots = (members.join(bot_users.select("user").distinct(), "user", "left_semi")
            .groupBy("cid").agg(F.count(F.lit(1)).cast("long").alias("bots")))
    out = keyed.join(bots, "cid", "left").withColumn("bots", F.coalesce(F.col("bots"), F.lit(0).cast("long")))
    share = round_half_up(F.col("bots").cast("double") / F.col("size").cast("double") * 10000.0) / 100.0
    return out.select("users", "polarity", "size", "bots", share.alias("share"))



# Plain SQL statements (DuckDB dialect) over a ``tweets`` view.  Pairs are found by
# comparing every two groups, a different method from the prefix-filtered
# join above.

def _passes_sql(n: str, overlap: str, boundary: str = "float") -> str:
    missing = f"({n} - {overlap})"
    if boundary == "exact":
        return f"5 * {missing} <= {n}"
    fold = (f"list_reduce([1::DOUBLE] || list_transform(range({missing}), lambda i: 1::DOUBLE / {n}::DOUBLE),"
            f" lambda acc, x: acc - x)")
    return f"(5 * {missing} < {n} OR (5 * {missing} = {n} AND {fold} >= 0.8::DOUBLE))"


def overlap_pairs_sql(groups_sql: str, kind: str, boundary: str = "float") -> str:
    return f"""
    WITH g AS (SELECT * FROM ({groups_sql}) WHERE regexp_full_match({kind}, '[a-zA-Z0-9]*')),
    e AS (SELECT {kind} AS k, unnest(users) AS u, size FROM g),
    p AS (SELECT a.k AS anchor, b.k AS partner, a.size AS anchor_size, b.size AS partner_size,
                 count(*)::BIGINT AS overlap
          FROM e a JOIN e b ON a.u = b.u WHERE a.k <> b.k AND a.size <= b.size
          GROUP BY a.k, b.k, a.size, b.size)
    SELECT * FROM p WHERE {_passes_sql("anchor_size", "overlap", boundary)}
    """


def communities_sql(groups_sql: str, signs_sql: str, kind: str) -> str:
    pairs = overlap_pairs_sql(groups_sql, kind)
    return f"""
    WITH pairs AS ({pairs}),
    lab AS (SELECT anchor, list_sort(list_distinct(list_concat(list(partner), [anchor]))) AS labels
            FROM pairs GROUP BY anchor),
    dd AS (SELECT DISTINCT l.labels, g.users, g.size FROM lab l JOIN ({groups_sql}) g ON g.{kind} = l.anchor),
    ex AS (SELECT labels, users, size, unnest(users) AS u FROM dd),
    sm AS (SELECT ex.labels, ex.users, ex.size, sum(coalesce(s.sign, 0)) AS t
           FROM ex LEFT JOIN ({signs_sql}) s ON s."user" = ex.u GROUP BY ex.labels, ex.users, ex.size)
    SELECT labels AS {kind}s, users, size::BIGINT AS size,
           CASE WHEN t > 0 THEN 'information' ELSE 'misinformation' END AS polarity,
           floor(t::DOUBLE / size::DOUBLE * 10000::DOUBLE) / 100::DOUBLE AS polarity_value
    FROM sm
    """


def community_pairs_sql(hashtag_sql: str, mention_sql: str) -> str:
    return f"""
    WITH pairs AS (
      SELECT h.hashtags, h.users AS hashtag_users, h.size AS hs, m.mentions, m.users AS mention_users,
             m.size AS ms, h.polarity, len(list_intersect(h.users, m.users))::BIGINT AS overlap
      FROM ({hashtag_sql}) h JOIN ({mention_sql}) m ON h.polarity = m.polarity)
    SELECT * FROM pairs WHERE {_passes_sql("least(hs, ms)", "overlap")}
    """


def merged_sql(hashtag_sql: str, mention_sql: str) -> str:
    return f"""
    WITH ok AS ({community_pairs_sql(hashtag_sql, mention_sql)}),
    keyed AS (
      SELECT CASE WHEN hs <= ms THEN hashtag_users ELSE mention_users END AS users, polarity,
             list_concat(list_transform(hashtags, lambda x: '#' || x),
                         list_transform(mentions, lambda x: '@' || x)) AS labels
      FROM ok)
    SELECT list_sort(list_distinct(flatten(list(labels)))) AS hashtags_mentions, users,
           len(users)::BIGINT AS size, polarity
    FROM keyed GROUP BY users, polarity
    """


def top_communities_sql(merged: str) -> str:
    return f"""
    SELECT (row_number() OVER (ORDER BY size DESC, hashtags_mentions, polarity))::INTEGER AS rank,
           size, hashtags_mentions, polarity
    FROM (SELECT DISTINCT size, hashtags_mentions, polarity FROM ({merged}))
    ORDER BY rank LIMIT 20
    """


def bot_share_sql(merged: str, bots_sql: str) -> str:
    return f"""
    WITH c AS ({merged}),
    ex AS (SELECT users, polarity, size, unnest(users) AS u FROM c),
    b AS (SELECT ex.users, ex.polarity, ex.size,
                 count(*) FILTER (WHERE ex.u IN (SELECT "user" FROM ({bots_sql}))) AS bots
          FROM ex GROUP BY ex.users, ex.polarity, ex.size)
    SELECT users, polarity, size, bots::BIGINT AS bots,
           floor(bots::DOUBLE / size::DOUBLE * 10000::DOUBLE + 0.5::DOUBLE) / 100::DOUBLE AS share
    FROM b
    """


from spreadlens.operators.groups import HASHTAG_GROUPS_SQL, MENTION_GROUPS_SQL
from spreadlens.operators.polarity import USER_SIGNS_SQL
from spreadlens.operators.reuse import SUSPECTED_BOT_USERS_50_SQL

HASHTAG_OVERLAP_PAIRS_SQL = overlap_pairs_sql(HASHTAG_GROUPS_SQL, "hashtag")
HASHTAG_OVERLAP_PAIRS_EXACT_SQL = overlap_pairs_sql(HASHTAG_GROUPS_SQL, "hashtag", "exact")
MENTION_OVERLAP_PAIRS_SQL = overlap_pairs_sql(MENTION_GROUPS_SQL, "mention")
HASHTAG_COMMUNITIES_SQL = communities_sql(HASHTAG_GROUPS_SQL, USER_SIGNS_SQL, "hashtag")
MENTION_COMMUNITIES_SQL = communities_sql(MENTION_GROUPS_SQL, USER_SIGNS_SQL, "mention")
COMMUNITY_OVERLAP_PAIRS_SQL = (
    "SELECT hashtags, hashtag_users, mentions, mention_users, polarity, overlap FROM ("
    + community_pairs_sql(HASHTAG_COMMUNITIES_SQL, MENTION_COMMUNITIES_SQL) + ")")
MERGED_COMMUNITIES_SQL = merged_sql(HASHTAG_COMMUNITIES_SQL, MENTION_COMMUNITIES_SQL)
TOP_COMMUNITIES_SQL = top_communities_sql(MERGED_COMMUNITIES_SQL)
COMMUNITY_BOT_SHARE_SQL = bot_share_sql(MERGED_COMMUNITIES_SQL, SUSPECTED_BOT_USERS_50_SQL)
