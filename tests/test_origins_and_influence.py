"""Influence, engagement, origins and copied messages on small made-up posts."""

import datetime
import random

import numpy as np
import pytest

from builders import frame, post
from spreadlens.operators import engagement, mentions, origins


def day(n):
    return datetime.datetime(2019, 5, 1) + datetime.timedelta(days=n)


def dense_ranks(pairs):
    names = sorted({x for pair in pairs for x in pair})
    at = {x: i for i, x in enumerate(names)}
    links = np.zeros((len(names), len(names)))
    for a, b in pairs:
        links[at[b], at[a]] = a != b
    out = links.sum(axis=0)
    moves = np.where(out > 0, links / np.maximum(out, 1), 1 / len(names))
    ranks = np.linalg.solve(np.eye(len(names)) - 0.85 * moves, np.full(len(names), 0.15 / len(names)))
    return {x: (int(links[at[x]].sum()), ranks[at[x]]) for x in names}


@pytest.mark.parametrize("shape", ["random", "star", "selves"])
def test_influence_equals_a_dense_solution(spark, shape):
    rng = random.Random(2)
    if shape == "random":  # nodes that mention nobody, one with an empty name, and mentions of oneself
        pairs = [(f"u{rng.randrange(40)}", f"u{int(rng.random() ** 2 * 60)}") for _ in range(150)] + [("u1", ""), ("", "u2"), ("u3", "u3")]
    elif shape == "star":  # everyone mentions the hub, which answers: scores swing back and forth
        pairs = [p for i in range(30) for p in (("hub", f"u{i}"), (f"u{i}", "hub"))]
    else:
        pairs = [("a", "a"), ("b", "b")]
    posts = frame(spark, [post(user=a or "_", mentions=[b or "_"]) for a, b in pairs * 2])
    got = {r["user"]: (r["mentioned_by"], r["rank"]) for r in mentions.mention_influence(posts).collect()}
    want = dense_ranks(pairs)
    assert set(got) == set(want)
    for name, (count, rank) in want.items():
        assert got[name][0] == count and got[name][1] == pytest.approx(rank, rel=5e-4)


def test_influence_of_nobody(spark):
    assert mentions.mention_influence(frame(spark, [post(mentions=[])])).collect() == []


def test_cross_side_shares(spark):
    posts = frame(spark, [post(user=a, mentions=m) for a, m in (("x", ["y", "y", "z"]), ("y", ["x", "y"]), ("z", ["x"]), ("x", ["y"]))])
    signs = spark.createDataFrame([("x", -1), ("y", 1)], "user string, sign int")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in mentions.cross_side_mentions(posts, signs).collect()}
    assert got == {(-1, 1): (3, 1, 75.0), (-1, 0): (1, 1, 25.0), (1, -1): (1, 1, 100.0), (0, -1): (1, 1, 100.0)}


def test_percentiles_equal_a_sorted_list(spark):
    rng = random.Random(6)
    counts = [int(rng.paretovariate(0.3)) % 5_000_000 - 3 for _ in range(700)] + [7] * 90
    rows = [post(retweets=c, type_page="Misinformation") for c in counts] + [post(retweets=None, favourites=4), post(type_page=None, retweets=1)]
    got = {(r["label"], r["measure"]): r for r in engagement.engagement_report(frame(spark, rows)).collect()}
    found = got["misinformation", "retweets"]
    smallest = lambda p: sorted(counts)[-(-len(counts) * p // 100) - 1]
    assert (found["posts"], found["total"], found["median"], found["p90"], found["p99"]) == (
        len(counts), sum(counts), smallest(50), smallest(90), smallest(99))
    assert set(got) == {("misinformation", "retweets"), ("misinformation", "favourites"), ("information", "favourites")}


def test_origins_match_a_direct_count(spark):
    rng = random.Random(3)
    rows, joined = [], {}
    for _ in range(400):
        user, tag, at = f"u{rng.randrange(25)}", f"t{rng.randrange(12)}", rng.choice([None, *range(9)])
        rows += [post(user=user, hashtags=[tag.upper()], post_date=None, tweet_date=None if at is None else day(at))] * rng.choice([1, 2])
        if at is not None:
            joined.setdefault(tag, {})[user] = min(at, joined.get(tag, {}).get(user, at))
    signs = {f"u{i}": rng.choice([-1, 1]) for i in range(20)}
    want = {}
    for tag, users in joined.items():
        if len(users) > 5:
            caught_on = sorted(users.values())[5]
            early = sorted(u for u, at in users.items() if at <= caught_on)
            total = sum(signs.get(u, 0) for u in early)
            want[tag] = (day(min(users.values())), day(caught_on), early, total, "information" if total > 0 else "misinformation")
    found = origins.hashtag_origins(frame(spark, rows), spark.createDataFrame(list(signs.items()), "user string, sign int"))
    assert want and {r[0]: tuple(r)[1:] for r in found.collect()} == want


def test_copies_differ_only_in_what_is_not_their_own_text(spark):
    rows = [post(user="a", text="Vote  NOW #x https://t.example/1", post_date=day(2), id_tweet=1),
            post(user="b", text="@a vote\tnow", post_date=day(1), id_tweet=2),
            post(user="c", text="#vote VOTE now\n", post_date=day(1), id_tweet=3),
            post(user="c", text="#vote VOTE now\n", post_date=day(1), id_tweet=3),
            post(user="a", text="vote, now", id_tweet=4), post(user="b", text="now vote", id_tweet=5),
            post(user="a", text="only mine", id_tweet=6), post(user="a", text="only mine", id_tweet=7),
            post(user="a", text="#x", id_tweet=8), post(user="b", text="#y", id_tweet=9), post(user="b", text=None, id_tweet=10),
            post(user="a", text="café", post_date=None, id_tweet=11), post(user="b", text="CAFÉ", post_date=None, id_tweet=12)]
    got = {r[0]: tuple(r)[1:] for r in origins.copied_messages(frame(spark, rows)).collect()}
    assert got == {"vote now": (3, 3, day(1), ["b", "c"]), "café": (2, 2, None, [])}


def test_edges_of_a_busy_account_are_spread_over_rows(spark, monkeypatch):
    monkeypatch.setattr(mentions, "ROW_TARGETS", 5)
    edges = spark.range(40).selectExpr("0L AS source", "id + 1 AS target")
    links = mentions._links(edges).collect()
    assert len(links) > 1 and {r["share"] for r in links} == {mentions.DAMPING / 40}
    assert sorted(t for r in links for t in r["targets"]) == list(range(1, 41))
