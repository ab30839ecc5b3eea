"""Properties: the fast paths equal simple ones on generated inputs."""

import json
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_root, rows_of, sf_dir
from spreadlens.functions import with_global_position
from spreadlens.operators import overlap
from spreadlens.sources import read_tweets, table_path


def _random_sets(seed, n_sets, n_users, hot_share=0.0):
    """Made-up sets of users; with ``hot_share`` one user is in that share
    of all sets, like a very busy account."""
    rnd = random.Random(seed)
    base = [f"u{i}" for i in range(n_users)]
    sets = {}
    for s in range(n_sets):
        size = rnd.randint(1, 25)
        members = set(rnd.sample(base, min(size, n_users)))
        if rnd.random() < hot_share:
            members.add("hot")
        sets[f"s{s}"] = sorted(members)
    # near-copies so that some pairs pass
    for s in range(0, n_sets, 3):
        src = sets[f"s{s}"]
        sets[f"c{s}"] = sorted(set(src[: max(1, len(src) - rnd.randint(0, 3))]) | {rnd.choice(base)})
    return sets


def _long(spark, sets, idc, sizec):
    rows = [(k, u, len(v)) for k, v in sets.items() for u in v]
    return spark.createDataFrame(rows, f"{idc} string, user string, {sizec} long")


@pytest.mark.parametrize("seed,hot", [(1, 0.0), (2, 0.33), (3, 0.9)])
@pytest.mark.parametrize("boundary", ["float", "exact"])
def test_prefix_join_equals_brute_force(spark, seed, hot, boundary):
    sets = _random_sets(seed, 60, 80, hot)
    small = _long(spark, sets, "sid", "ssize")
    large = _long(spark, sets, "lid", "lsize")
    fast = rows_of(overlap.containment_pairs(small, large, exclude_same=True, boundary=boundary))
    slow = rows_of(overlap.brute_force_pairs(small, large, exclude_same=True, boundary=boundary))
    assert fast == slow
    assert fast, "the generated sets should produce some pairs"


def test_prefix_join_with_keys_and_strict_sizes(spark):
    a = _random_sets(4, 40, 50)
    b = {f"b{k}": v for k, v in _random_sets(5, 40, 50).items()}
    rnd = random.Random(6)
    keys = {k: rnd.choice(["x", "y"]) for k in list(a) + list(b)}

    def keyed(sets, idc, sizec):
        rows = [(k, u, len(v), keys[k]) for k, v in sets.items() for u in v]
        return spark.createDataFrame(rows, f"{idc} string, user string, {sizec} long, side string")

    small, large = keyed(a, "sid", "ssize"), keyed(b, "lid", "lsize")
    for strict in (False, True):
        fast = overlap.containment_pairs(small, large, keys=("side",), strictly_larger=strict)
        slow = overlap.brute_force_pairs(small, large, keys=("side",), strictly_larger=strict)
        assert rows_of(fast) == rows_of(slow)


def test_overlap_plans_have_no_cartesian_product(spark):
    sets = _random_sets(7, 20, 30)
    plan = overlap.containment_pairs(_long(spark, sets, "sid", "ssize"),
                                     _long(spark, sets, "lid", "lsize"))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan


def test_global_position_equals_row_number(spark):
    rnd = random.Random(8)
    rows = [(rnd.randint(0, 50), [f"l{rnd.randint(0, 9)}" for _ in range(rnd.randint(1, 3))], i)
            for i in range(500)]
    df = spark.createDataFrame(rows, "size long, labels array<string>, uniq long").repartition(7)
    order = [F.desc("size"), F.asc("labels"), F.asc("uniq")]
    fast = rows_of(with_global_position(df, order, "pos"))
    slow = rows_of(df.withColumn("pos", (F.row_number().over(Window.orderBy(*order)) - 1).cast("long")))
    assert fast == slow


def _python_reason(doc):
    try:
        j = json.loads(doc)
    except ValueError:
        return "invalid_json"
    if not isinstance(j, dict):
        return "invalid_json"
    v = j.get("id_tweet")
    if isinstance(v, dict):
        v = v.get("$numberLong")
    ok = False
    if isinstance(v, int) and not isinstance(v, bool):
        ok = -2**63 <= v < 2**63
    elif isinstance(v, str) and v.strip().lstrip("-").isdigit():
        ok = -2**63 <= int(v) < 2**63
    if not ok:
        return "no_id"
    if j.get("type_page") is None:
        return "no_type_page"
    t = j.get("Tweet")
    if not isinstance(t, dict) or t.get("user") is None:
        return "no_user"
    if t["user"].get("screenName") is None:
        return "no_screen_name"
    return None


def test_data_root_is_configured():
    assert data_root()


def test_probe_prefix_always_covers_enough_members(spark):
    rnd = random.Random(21)
    rows = []
    for s in range(30):
        n = rnd.choice([1, 2, 3, 5, 6, 9, 10, 20, 99, 500, 3000])
        rows += [(f"s{s}", f"u{rnd.randint(0, 40)}-{i}" if i % 3 else f"hot{i % 7}", n) for i in range(n)]
    small = spark.createDataFrame(rows, "sid string, user string, ssize long").dropDuplicates(["sid", "user"])
    sizes = small.groupBy("sid").agg(F.count("*").alias("n"))
    small = small.drop("ssize").join(sizes.withColumnRenamed("n", "ssize"), "sid")
    large = small.select(F.col("sid").alias("lid"), "user", F.col("ssize").alias("lsize"))
    prefix = overlap.probe_prefix(small, large, [])
    got = prefix.groupBy("sid", "ssize").agg(F.count("*").alias("probes"))
    short = got.where(F.col("probes") < F.floor(F.col("ssize") / 5) + 1).count()
    assert short == 0 and got.count() == sizes.count()


def _python_fold_passes(n, overlap):
    """The boundary rule written as a plain loop over doubles."""
    missing = n - overlap
    if 5 * missing < n:
        return True
    if 5 * missing > n:
        return False
    t = 1.0
    for _ in range(missing):
        t -= 1.0 / n
    return t >= 0.8


def test_boundary_fold_matches_a_direct_loop(spark):
    from spreadlens.functions import overlap_passes
    cases = [(n, o) for n in range(1, 401) for o in {n - n // 5, n - n // 5 - 1, n - n // 5 + 1} if 0 <= o <= n]
    df = spark.createDataFrame(cases, "n long, overlap long")
    got = {(n, o): p for n, o, p in df.select("n", "overlap", overlap_passes(F.col("n"), F.col("overlap"))).collect()}
    assert got == {c: _python_fold_passes(*c) for c in cases}


def test_polarity_counts_add_up_and_tiers_nest(spark):
    from spreadlens.operators import polarity as pol
    tweets = read_tweets(spark, table_path(sf_dir("odd"), "tweets"))
    polarity = pol.user_polarity(tweets)
    eligible = tweets.where("Tweet.user IS NOT NULL AND Tweet.user.screenName IS NOT NULL AND type_page IS NOT NULL "
                            "AND Tweet.user.followersCount IS NOT NULL AND Tweet.user.friendsCount IS NOT NULL")
    assert polarity.agg(F.sum("tweets")).first()[0] == eligible.count()
    tiers = [set(rows_of(f(polarity))) for f in (pol.polarized_users, pol.likely_sources, pol.strong_sources)]
    assert tiers[2] <= tiers[1] <= tiers[0]
