"""The network of who mentions whom: influence of accounts, and mentions
within and between the two sides.

Influence is PageRank.  With damping ``c``, the rank of a node is
proportional to ``y = 1 + c * (sum of y(u) / out(u) over mentions from u)``;
spreading the rank of nodes that mention nobody over all nodes only changes
the common factor, which the final division by the sum of ``y`` removes.
Iterating from ``y = 1`` therefore needs no global value between steps, and
every step adds a gain that is never negative.  If no node gains more than
``q`` times what it gained the round before, all gains to come are at most
``q / (1 - q)`` times the last one, which tells when to stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlens.functions import share_percent
from spreadlens.operators.polarity import USER_SIGNS_SQL
from spreadlens.operators.posts import ENTITY_OCCURRENCES_SQL, MENTION, mention_uses
from spreadlens.sources.workspace import discard, materialize

DAMPING = 0.85
#: Steps per round: they run as one job, and only the last one's result is saved.
STEPS = 4
#: Edges of one node that are stored in one row.
ROW_TARGETS = 1000


def mention_influence(tweets: DataFrame, *, tolerance: float = 2e-4) -> DataFrame:
    """``user, mentioned_by, rank`` for every account that mentions or is
    mentioned, by its cleaned name (the empty one included).

    Repeated mentions count once.  Mentioning oneself makes a node but no
    edge.  Ranks sum to 1 and are within ``tolerance`` (relative) of the exact
    solution.
    """
    pairs = materialize(mention_uses(tweets).select("user", MENTION).distinct(), "mentions")
    names = pairs.select("user").unionByName(pairs.select(F.col(MENTION).alias("user"))).distinct()
    nodes = materialize(names.select("user", F.monotonically_increasing_id().alias("node")), "nodes")
    edges = materialize(
        pairs.where(F.col("user") != F.col(MENTION)).join(nodes.withColumnRenamed("node", "source"), "user")
        .join(nodes.select(F.col("user").alias(MENTION), F.col("node").alias("target")), MENTION).select("source", "target"), "edges")
    mentioned = edges.groupBy(F.col("target").alias("node")).agg(F.count(F.lit(1)).alias("mentioned_by"))
    scores = influence_scores(materialize(_links(edges), "links"), tolerance)
    ranked = materialize(
        nodes.join(mentioned, "node", "left").join(scores, "node", "left")
        .select("user", F.coalesce("mentioned_by", F.lit(0)).cast("long").alias("mentioned_by"), _score().alias("score")), "scores")
    return ranked.select("user", "mentioned_by", (F.col("score") / ranked.agg(F.sum("score")).scalar()).alias("rank"))


def _links(edges: DataFrame) -> DataFrame:
    """``source, share, targets``: the edges of a node side by side, in rows of
    about :data:`ROW_TARGETS`, as every step sends them to the node's score.
    ``share`` is what each edge passes on of that score."""
    out = edges.groupBy("source").agg(F.count(F.lit(1)).alias("out"))
    return (edges.join(out, "source").groupBy("source", "out", F.pmod(F.xxhash64("target"), F.ceil(F.col("out") / ROW_TARGETS)))
            .agg(F.collect_list("target").alias("targets")).select("source", (DAMPING / F.col("out")).alias("share"), "targets"))


def influence_scores(links: DataFrame, tolerance: float) -> DataFrame:
    """``node, score`` for every mentioned account, up to a common factor; all
    others have score 1."""
    scores = links.select(F.explode("targets").alias("node")).distinct().select(
        "node", F.lit(1.0).alias("score"), F.lit(None).cast("double").alias("gain"))
    while True:
        reached = scores
        for _ in range(STEPS):
            reached = _step(links, reached)
        before = scores.select("node", F.col("score").alias("old"), F.col("gain").alias("old_gain"))
        updated = materialize(reached.join(before, "node").select(
            "node", "score", F.greatest(F.col("score") - F.col("old"), F.lit(0.0)).alias("gain"), "old_gain"), "influence")
        open_gain = F.col("gain") > tolerance / 100 * F.col("score")
        growth, gain = updated.agg(F.max(F.when(open_gain, F.coalesce(F.col("gain") / F.col("old_gain"), F.lit(1.0)))),
                                   F.max(F.col("gain") / F.col("score"))).first()
        discard(scores)
        scores = updated.drop("old_gain")
        scores.scratch = updated.scratch
        if growth is None or growth < 1 and gain * growth / (1 - growth) <= tolerance / 2:
            return scores.select("node", "score")


def _score() -> Column:
    """The score of a node; one that nobody mentions has no row and keeps 1."""
    return F.coalesce("score", F.lit(1.0))


def _step(links: DataFrame, scores: DataFrame) -> DataFrame:
    passed_on = F.col("share") * _score()
    return (links.join(scores.select(F.col("node").alias("source"), "score"), "source", "left")
            .select(passed_on.alias("part"), F.explode("targets").alias("node"))
            .groupBy("node").agg((1 + F.sum("part")).alias("score")))


def cross_side_mentions(tweets: DataFrame, signs: DataFrame) -> DataFrame:
    """``from_sign, to_sign, mentions, pairs, share``: mentions of other
    accounts by the leaning of both ends, 0 where an account has none.

    ``share`` is the percentage of all mentions from that side.  Mentions are
    counted per pair of accounts before the joins, so a busy account's posts
    are combined where they are read.
    """
    counted = (mention_uses(tweets).where(F.col("user") != F.col(MENTION))
               .groupBy("user", MENTION).agg(F.count(F.lit(1)).alias("n")))
    sign_of = lambda name, as_: signs.select(F.col("user").alias(name), F.col("sign").alias(as_))
    sides = (counted.join(sign_of("user", "from_sign"), "user", "left").join(sign_of(MENTION, "to_sign"), MENTION, "left")
             .groupBy(F.coalesce("from_sign", F.lit(0)).alias("from_sign"), F.coalesce("to_sign", F.lit(0)).alias("to_sign"))
             .agg(F.sum("n").cast("long").alias("mentions"), F.count(F.lit(1)).cast("long").alias("pairs")))
    total = F.sum("mentions").over(Window.partitionBy("from_sign"))
    return sides.withColumn("share", share_percent(F.col("mentions"), total))


# Plain SQL statement (DuckDB dialect) over a ``tweets`` view.
CROSS_SIDE_MENTIONS_SQL = f"""
WITH signs AS ({USER_SIGNS_SQL}),
sides AS (
  SELECT coalesce(f.sign, 0)::INTEGER AS from_sign, coalesce(t.sign, 0)::INTEGER AS to_sign,
         count(*)::BIGINT AS mentions, count(DISTINCT (e."user", e.entity))::BIGINT AS pairs
  FROM ({ENTITY_OCCURRENCES_SQL}) e
  LEFT JOIN signs f ON f."user" = e."user" LEFT JOIN signs t ON t."user" = e.entity
  WHERE e.kind = 'mention' AND e."user" <> e.entity
  GROUP BY 1, 2)
SELECT *, floor(mentions::DOUBLE / (sum(mentions) OVER (PARTITION BY from_sign))::DOUBLE * 10000::DOUBLE + 0.5::DOUBLE)
          / 100::DOUBLE AS share
FROM sides
"""
