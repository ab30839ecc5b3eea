"""Accounts that act as one: pairs that push nearly the same mix of hashtags
and mentions.

An account is a vector with one entry per hashtag or mention in its reuse
profile: its percentage, times the logarithm of how rare the entity is.  The
join finds all pairs whose cosine reaches the threshold without forming the
others.  Each account probes with its rarest entities only, up to the point
where the rest of its vector is shorter than the threshold.  The rarest entity
that a similar pair shares is then among the probes of both: if one account
had it in the rest, all shared entities would be, and their product could not
reach the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadlens.operators.posts import HASHTAG, MENTION
from spreadlens.operators.reuse import REUSE_PROFILE_SQL
from spreadlens.sources.workspace import materialize

#: Room for rounding when the filter compares sums of doubles.
SLACK = 1e-6


def entity_weights(profiles: DataFrame) -> DataFrame:
    """``user, kind, entity, weight, used_by, entities``: unit vectors, all
    listed entities included, and how many those are; an account with only
    zero weights has no rows.

    A hashtag and a mention spelled alike are two entities.
    """
    listed = profiles.select("user", F.explode(F.concat(
        F.transform("hashtags", lambda x: F.struct(F.lit(HASHTAG).alias("kind"), x[HASHTAG].alias("entity"), x["percentage"].alias("share"))),
        F.transform("mentions", lambda x: F.struct(F.lit(MENTION).alias("kind"), x[MENTION].alias("entity"), x["percentage"].alias("share"))),
    )).alias("e")).select("user", "e.*")
    used = listed.groupBy("kind", "entity").agg(F.count(F.lit(1)).alias("used_by"))
    accounts = profiles.agg(F.count(F.lit(1))).scalar()
    weight = F.col("share") * F.log(accounts / F.col("used_by"))
    account = Window.partitionBy("user")
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(account))
    return (listed.join(used, ["kind", "entity"]).withColumn("raw", weight)
            .withColumns({"norm": norm, "entities": F.count(F.lit(1)).over(account)}).where(F.col("norm") > 0)
            .select("user", "kind", "entity", (F.col("raw") / F.col("norm")).alias("weight"), "used_by", "entities"))


def probing_entities(weights: DataFrame, min_similarity: float) -> DataFrame:
    """The rows of ``weights`` whose entities an account probes with, and
    ``rest``, the length of what its vector has besides them.

    The sums run from the most common entity to the rarest, so each adds one
    term to the one before; an account may list very many entities.
    """
    so_far = (Window.partitionBy("user").orderBy(F.desc("used_by"), F.desc("kind"), F.desc("entity"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    square = F.col("weight") * F.col("weight")
    probing = weights.withColumn("so_far", F.sum(square).over(so_far)).where(F.col("so_far") >= min_similarity ** 2 - SLACK)
    rest = F.min(F.col("so_far") - square).over(Window.partitionBy("user"))
    return probing.withColumn("rest", F.sqrt(F.greatest(F.lit(0.0), rest))).drop("so_far")


def coordinated_accounts(profiles: DataFrame, *, min_similarity: float = 0.8) -> DataFrame:
    """``user_a, user_b, similarity, shared`` for every pair of accounts whose
    vectors have a cosine of at least ``min_similarity``, each pair once.

    ``profiles`` has one row per account, as the reuse profile returns it.
    ``shared`` counts the entities that both list.
    """
    entity = ["kind", "entity"]
    weights = materialize(entity_weights(materialize(profiles, "profiles")), "weights")
    probes = materialize(probing_entities(weights, min_similarity), "probes")

    def side(table: DataFrame, name: str, *columns: str) -> DataFrame:
        return table.select(*entity, *[F.col(c).alias(f"{c}_{name}") for c in ("user", "weight", *columns)])

    product = F.sum(F.col("weight_a") * F.col("weight_b"))
    # What the probes leave open is at most the longer rest.
    likely = (side(probes, "a", "rest", "entities").join(side(probes, "b", "rest", "entities"), entity).where(F.col("user_a") < F.col("user_b"))
              .groupBy("user_a", "entities_a", "user_b", "entities_b").agg(product.alias("found"), F.max(F.greatest("rest_a", "rest_b")).alias("rest"))
              .where(F.col("found") + F.col("rest") >= min_similarity - SLACK))
    # The account with fewer entities looks its own up in the other's list, which may be very long.
    swap = F.col("entities_a") > F.col("entities_b")
    pairs = materialize(likely.select(F.when(swap, F.col("user_b")).otherwise(F.col("user_a")).alias("user_a"),
                                      F.when(swap, F.col("user_a")).otherwise(F.col("user_b")).alias("user_b")), "pairs")
    return (pairs.join(side(weights, "a"), "user_a").join(side(weights, "b"), ["user_b", *entity])
            .groupBy(F.least("user_a", "user_b").alias("user_a"), F.greatest("user_a", "user_b").alias("user_b"))
            .agg(product.alias("similarity"), F.count(F.lit(1)).alias("shared"))
            .where(F.col("similarity") >= min_similarity))


# Plain SQL statement (DuckDB dialect) over a ``tweets`` view.
COORDINATED_ACCOUNTS_SQL = f"""
WITH profiles AS ({REUSE_PROFILE_SQL}),
listed AS (
  SELECT "user", 'hashtag' AS kind, h.hashtag AS entity, h.percentage AS share FROM (SELECT "user", unnest(hashtags) AS h FROM profiles)
  UNION ALL
  SELECT "user", 'mention', m.mention, m.percentage FROM (SELECT "user", unnest(mentions) AS m FROM profiles)),
used AS (SELECT kind, entity, ln((SELECT count(*) FROM profiles) / count(*)) AS rarity FROM listed GROUP BY 1, 2),
weights AS (SELECT *, share * rarity AS weight FROM listed JOIN used USING (kind, entity)),
norms AS (SELECT "user", sqrt(sum(weight * weight)) AS norm FROM weights GROUP BY 1)
SELECT a."user" AS user_a, b."user" AS user_b, sum(a.weight * b.weight) / (x.norm * y.norm) AS similarity, count(*)::BIGINT AS shared
FROM weights a JOIN weights b ON a.kind = b.kind AND a.entity = b.entity AND a."user" < b."user"
JOIN norms x ON x."user" = a."user" JOIN norms y ON y."user" = b."user"
WHERE x.norm > 0 AND y.norm > 0 GROUP BY 1, 2, x.norm, y.norm HAVING sum(a.weight * b.weight) / (x.norm * y.norm) >= 0.8
"""
