"""Rhythm, coordination and overview of accounts, and the refresh of all saved outputs."""

import datetime
import math
import random
import time

import pytest
from pyspark.sql import functions as F

from builders import frame, post
from conftest import duck, rows_of, sf_dir, sql_rows
from spreadlens.operators import activity, coordination, overview
from spreadlens.plans import jobs
from spreadlens.sources import scratch_path


def rounded(rows):
    return sorted((tuple(float(f"{v:.8g}") if isinstance(v, float) else v for v in row) for row in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name, sql", [("posting_rhythm", activity.POSTING_RHYTHM_SQL),
                                       ("coordinated_accounts", coordination.COORDINATED_ACCOUNTS_SQL)])
def test_equals_sql_up_to_rounding(spark, scale, name, sql):
    assert rounded(rows_of(getattr(jobs, name)(spark, sf_dir(scale)))) == rounded(sql_rows(duck(scale), sql))


def test_rhythm_of_hand_worked_posts(spark):
    start = datetime.datetime(2019, 5, 1, 23, 59, 0)
    at = lambda user, *seconds: [post(user=user, post_date=start + datetime.timedelta(seconds=s)) for s in seconds]
    repeated = [post(user="even", id_tweet=7, post_date=start + datetime.timedelta(seconds=s)) for s in (0, 500, 0)]
    rows = (repeated + at("even", 60, 120, 180, 240, 300) + at("still", *[5] * 6) + at("few", 1, 2, 3, 4, 5)
            + at("mixed", 0, 0, 0.5, 10, 10, 7210) + [post(user="few", post_date=None)])
    got = {r["user"]: tuple(r)[1:] for r in activity.posting_rhythm(frame(spark, rows)).collect()}
    assert got["even"] == (6, 60.0, 0.0, 2, 5)
    assert got["still"] == (6, 0.0, None, 1, 6)
    assert got["mixed"][:2] == (6, 0.5) and got["mixed"][3:] == (2, 5)
    assert set(got) == {"even", "still", "mixed"}


def test_coordination_over_random_profiles(spark):
    rng = random.Random(4)
    rows = []
    for i in range(150):
        base = i // 5 if i % 3 else i
        tags = [("all", 10.0)] + [(f"t{(base * 7 + k) % 60}", rng.choice([20.0, 25.0, 60.0])) for k in range(rng.randrange(1, 6))]
        rows.append((f"u{i}", 10, sorted(set(dict(tags).items())), [("t1", float(rng.randrange(0, 30)))]))
    rows += [("only common", 10, [("all", 50.0)], [("t1", 3.0)])]
    profiles = spark.createDataFrame(rows, """user string, tweets_count bigint, hashtags array<struct<hashtag: string, percentage: double>>,
                                              mentions array<struct<mention: string, percentage: double>>""")

    vectors = {u: {("h", t): p for t, p in tags} | {("m", t): p for t, p in names} for u, _, tags, names in rows}
    used = {}
    for v in vectors.values():
        for e in v:
            used[e] = used.get(e, 0) + 1
    weights = {u: {e: p * math.log(len(rows) / used[e]) for e, p in v.items()} for u, v in vectors.items()}
    norm = {u: math.sqrt(sum(x * x for x in w.values())) for u, w in weights.items()}
    want = {(a, b): len(vectors[a].keys() & vectors[b].keys()) for a in weights for b in weights if a < b and norm[a] and norm[b]
            and sum(x * weights[b].get(e, 0) for e, x in weights[a].items()) / norm[a] / norm[b] >= 0.8}
    found = coordination.coordinated_accounts(profiles).collect()
    assert {(r["user_a"], r["user_b"]): r["shared"] for r in found} == want and len(found) == len(want) > 50


def test_an_account_with_very_many_entities_is_summed_in_one_pass(spark):
    n = 200_000
    weights = spark.range(n).select(F.lit("busy").alias("user"), F.lit("hashtag").alias("kind"), F.col("id").cast("string").alias("entity"),
                                    F.lit(n ** -0.5).alias("weight"), F.col("id").alias("used_by"), F.lit(n).alias("entities"))
    start = time.monotonic()
    count, rarest, rest = coordination.probing_entities(weights, 0.8).agg(F.count("*"), F.min("used_by"), F.max("rest")).first()
    assert time.monotonic() - start < 30
    assert rarest == 0 and count == pytest.approx(0.36 * n, abs=2) and rest == pytest.approx(0.8, abs=1e-4)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_overview_agrees_with_every_analysis(spark, scale):
    got = jobs.account_overview(spark, sf_dir(scale)).cache()
    assert rows_of(got.drop("influence")) == sql_rows(duck(scale), overview.ACCOUNT_FACTS_SQL)
    ranks = {r["user"]: r["rank"] for r in jobs.mention_influence(spark, sf_dir(scale)).collect()}
    for row in got.collect():
        known = ranks.get(row["user"])
        assert row["influence"] == (known and pytest.approx(known, rel=1e-9))


def test_refresh_replaces_its_outputs(spark):
    out = scratch_path(spark, "refresh")
    first = rows_of(jobs.analysis_refresh(spark, sf_dir("odd"), out))
    assert len(first) == 15 and len({(kind, output) for kind, output, _ in first}) == 15
    assert rows_of(jobs.analysis_refresh(spark, sf_dir("odd"), out)) == first
    rows = {(kind, output): n for kind, output, n in first}
    assert rows["table", "rejects"] == jobs.tweet_rejects(spark, sf_dir("odd")).count()
    ids = duck("odd").execute("SELECT id_tweet FROM tweets UNION SELECT id_tweet FROM tweet_updates").fetchall()
    ids = {i for i, in ids} | {r["id_tweet"] for r in jobs.normalize_tweets(spark, sf_dir("odd")).select("id_tweet").collect()}
    posts = spark.read.parquet(f"{out}/tables/posts")
    assert rows["table", "posts"] == posts.count() == len(ids)
    assert rows["table", "polarity"] == jobs.pol.user_polarity(posts).count()
