"""Set-containment join: pairs of user sets where the smaller one lies at
least 80% inside the larger.

The naive form compares every pair of sets, or joins on ``user`` and counts
shared members, which costs the sum over users of (sets per user)^2 -- and
the accounts being hunted are exactly the ones in most sets.  Here the join
uses prefix filtering (Chaudhuri, Ganti and Kaushik, "A Primitive Operator
for Similarity Joins in Data Cleaning", ICDE 2006):

* A set S of n users can lose at most floor(n / 5) members and still pass,
  so any floor(n / 5) + 1 of its members include one that the partner
  shares.  Each S probes with such a *prefix* only, chosen among its
  members that occur in the fewest candidate partner sets, so prolific
  accounts rarely probe.
* The same bound filters what the probes find.  At most floor(n / 5) of the
  ``p`` members that probe can be missing from a partner, so a partner that
  shares fewer than ``p - floor(n / 5)`` of them is dropped.  A longer prefix
  makes this test sharper; :data:`EXTRA_SHARE` sets how much longer.
* The exact overlap of the remaining candidates is counted by an equi-join
  on ``(partner, user)``.

Prefixes are chosen without sorting any set in one task.  Members are
ranked by (partner-set frequency, hash bucket); one aggregation per set
builds a mergeable quantile sketch of those ranks and reads off a cut-off
at a share of the set that is certain to cover floor(n / 5) + 1 members:
the needed share k / n plus the sketch's rank error, rounded up to a fixed
grid.  Every member at or below the cut-off probes.  Taking a few extra
members never loses a pair; it only adds candidates that verification
rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlens.functions import overlap_passes

#: Hash buckets used to break frequency ties when cutting prefixes.
TIE_BUCKETS = 16
#: Quantile sketch accuracy; its rank error is at most 1 / SKETCH_ACCURACY of a set.
SKETCH_ACCURACY = 1000
#: Share of a set that probes beyond what finding every pair needs.
EXTRA_SHARE = 0.1
#: Shares of a set at which the rank sketch is read; the smallest one at or
#: above the needed share is used.  k / n always exceeds 0.2.
PREFIX_SHARES = (0.202, 0.205, 0.21, 0.22, 0.23, 0.25, 0.27, 0.3, 0.34, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)


def containment_pairs(small: DataFrame, large: DataFrame, *, keys: tuple[str, ...] = (),
                      strictly_larger: bool = False, exclude_same: bool = False,
                      boundary: str = "float") -> DataFrame:
    """Pairs ``(sid, lid)`` where set ``sid`` lies >= 80% inside set ``lid``.

    ``small`` has rows ``sid, user, ssize`` and ``large`` rows ``lid, user,
    lsize`` (one row per member, sizes repeated), both optionally with the
    columns in ``keys`` that a pair must share (e.g. a polarity).  A pair
    needs ``ssize <= lsize`` (``<`` with ``strictly_larger``) and, with
    ``exclude_same``, ``sid != lid``.  The 80% test is relative to the
    ``sid`` set; see :func:`spreadlens.functions.overlap_passes` for
    ``boundary``.  Returns ``sid, lid, ssize, lsize, overlap``.
    """
    keys = list(keys)
    s = small.select("sid", "user", "ssize", *keys)
    lg = large.select("lid", "user", "lsize", *keys)

    size_ok = (F.col("lsize") > F.col("ssize")) if strictly_larger else (F.col("lsize") >= F.col("ssize"))
    cond = size_ok & (F.col("sid") != F.col("lid")) if exclude_same else size_ok
    candidates = candidate_pairs(probe_prefix(s, lg, keys), lg, keys, cond)

    shared = (
        s.select("sid", "user").join(candidates, "sid")
        .join(lg.select("lid", "user"), ["lid", "user"])
        .groupBy("sid", "lid", "ssize", "lsize")
        .agg(F.count(F.lit(1)).cast("long").alias("overlap"))
    )
    return shared.where(overlap_passes(F.col("ssize"), F.col("overlap"), boundary))


def candidate_pairs(prefix: DataFrame, lg: DataFrame, keys: list[str], cond: Column) -> DataFrame:
    """``sid, lid, ssize, lsize`` of the pairs that share enough of the
    members that probe."""
    probes = prefix.groupBy("sid").agg(F.count(F.lit(1)).alias("probes"))
    return (prefix.join(lg, ["user", *keys]).where(cond)
            .groupBy("sid", "lid", "ssize", "lsize").agg(F.count(F.lit(1)).alias("found"))
            .join(probes, "sid").where(F.col("found") >= F.col("probes") - F.floor(F.col("ssize") / 5))
            .select("sid", "lid", "ssize", "lsize"))


def probe_prefix(s: DataFrame, lg: DataFrame, keys: list[str]) -> DataFrame:
    """Members of each ``sid`` set that probe: at least floor(n / 5) + 1 of
    them, preferring members found in the fewest ``lid`` sets."""
    freq = lg.groupBy("user", *keys).agg(F.count(F.lit(1)).alias("freq"))
    rank_key = (F.coalesce(F.col("freq"), F.lit(0)) * F.lit(TIE_BUCKETS)
                + F.pmod(F.xxhash64("user"), F.lit(TIE_BUCKETS)))
    ranked = s.join(freq, ["user", *keys], "left").withColumn("rk", rank_key)

    need = ((F.floor(F.col("ssize") / 5) + 1) / F.col("ssize").cast("double")
            + F.lit(EXTRA_SHARE + 1.0 / SKETCH_ACCURACY))
    shares = F.array(*[F.lit(x) for x in PREFIX_SHARES])
    slot = F.least(F.size(F.filter(shares, lambda x: x < need)) + 1, F.lit(len(PREFIX_SHARES)))
    cutoff = (ranked.groupBy("sid", "ssize")
              .agg(F.percentile_approx("rk", list(PREFIX_SHARES), SKETCH_ACCURACY).alias("qs"))
              .select("sid", F.element_at("qs", slot).alias("cut")))
    return ranked.join(cutoff, "sid").where(F.col("rk") <= F.col("cut")).select("sid", "user", "ssize", *keys)


def brute_force_pairs(small: DataFrame, large: DataFrame, *, keys: tuple[str, ...] = (),
                      strictly_larger: bool = False, exclude_same: bool = False,
                      boundary: str = "float") -> DataFrame:
    """The same result by counting shared members over every common user.

    Quadratic in the number of sets per user; kept as an independent check
    of :func:`containment_pairs` on small inputs.
    """
    keys = list(keys)
    s = small.select("sid", "user", "ssize", *keys)
    lg = large.select("lid", "user", "lsize", *keys)
    size_ok = (F.col("lsize") > F.col("ssize")) if strictly_larger else (F.col("lsize") >= F.col("ssize"))
    cond = size_ok & (F.col("sid") != F.col("lid")) if exclude_same else size_ok
    shared = (s.join(lg, ["user", *keys]).where(cond)
              .groupBy("sid", "lid", "ssize", "lsize")
              .agg(F.count(F.lit(1)).cast("long").alias("overlap")))
    return shared.where(overlap_passes(F.col("ssize"), F.col("overlap"), boundary))
