"""Connected components of an undirected edge list, by alternating
large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014).

Every step re-attaches a node's neighbours to the smallest node around it:
the large-star step those larger than the node, the small-star step those
smaller.  Neither step changes what is connected, and the number of rounds
is at most O(log^2 n) whatever the shape of the graph, chains included.  At
the fixed point every node hangs directly on the smallest node of its
component.  A round is two aggregations and two joins; hub nodes are
pre-aggregated before the shuffle and their join partitions can be split.
Each round is written to the shared folder, and the one before is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlens.sources.workspace import discard, materialize


def component_labels(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``node, component`` for every node on an edge between two different
    nodes; ``component`` is the smallest node reachable.

    Nodes may be of any type with an order.  Edges with a null end are
    ignored; repeated edges and either direction are fine.
    """
    a, b = F.col(src), F.col(dst)
    stars = materialize(
        edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    seen = _fingerprint(stars)
    while seen[0]:
        updated = materialize(_small_star(_large_star(stars)), "edges")
        discard(stars)
        stars, before, seen = updated, seen, _fingerprint(updated)
        if seen == before:
            break
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return (edges.select(F.col("v").alias("u"), F.col("u").alias("v")).join(low, "u")
            .select(F.col("v").alias("u"), F.col("low").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach a node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    return (edges.join(low, "u").where(F.col("v") != F.col("low"))
            .select(F.col("v").alias("u"), F.col("low").alias("v"))
            .unionByName(low.select("u", F.col("low").alias("v"))).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame, src: str, dst: str, node: str) -> DataFrame:
    """``<node>, component, component_size`` for every node on some edge;
    ``component`` is the smallest node (binary string order) reachable."""
    nodes = edges.select(F.col(src).alias("node")).unionByName(edges.select(F.col(dst).alias("node"))).distinct()
    labels = (nodes.join(component_labels(edges, src, dst), "node", "left")
              .select("node", F.coalesce("component", "node").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias(node), "component", "component_size")


def components_sql(pairs_sql: str, node: str) -> str:
    """Plain SQL statement (DuckDB dialect): components by a recursive closure."""
    return f"""
    WITH RECURSIVE e AS (
      SELECT anchor AS a, partner AS b FROM ({pairs_sql})
      UNION SELECT partner, anchor FROM ({pairs_sql})),
    r(n, reach) AS (SELECT DISTINCT a, a FROM e UNION SELECT r.n, e.b FROM r JOIN e ON e.a = r.reach),
    c AS (SELECT n, min(reach) AS component FROM r GROUP BY n)
    SELECT n AS {node}, component, (count(*) OVER (PARTITION BY component))::BIGINT AS component_size FROM c
    """


from spreadlens.operators.communities import (
    HASHTAG_OVERLAP_PAIRS_SQL, MENTION_OVERLAP_PAIRS_SQL)

HASHTAG_OVERLAP_COMPONENTS_SQL = components_sql(HASHTAG_OVERLAP_PAIRS_SQL, "hashtag")
MENTION_OVERLAP_COMPONENTS_SQL = components_sql(MENTION_OVERLAP_PAIRS_SQL, "mention")
