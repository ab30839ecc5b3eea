"""Hand-worked cases for each threshold and rounding rule."""

import pytest
from pyspark.sql import functions as F

from builders import communities_table, frame, group_members, post
from conftest import plain, rows_of
from spreadlens.functions import overlap_passes
from spreadlens.operators import communities as com
from spreadlens.operators import groups as grp
from spreadlens.operators import polarity as pol
from spreadlens.operators import vocabulary as voc


def test_polarity_rounds_half_up_on_scaled_doubles(spark):
    rows = [post("a_b", "misinformation", followers=40, friends=23),
            post("a_b", "Misinformation", followers=40, friends=23),
            post("a_b", "mainstream", followers=40, friends=23)]
    got = rows_of(pol.user_polarity(frame(spark, rows)))
    assert got == [("ab", 66.67, 33.33, 3, 0.57)]


def test_hashtags_raw_in_vocabulary_lowered_in_groups(spark):
    rows = [post(f"u{i}", hashtags=["Vote"]) for i in range(3)] + \
           [post(f"u{i}", hashtags=["vote"]) for i in range(3, 6)]
    df = frame(spark, rows)
    assert rows_of(voc.hashtag_count(df)) == [(2,)]
    groups = rows_of(grp.hashtag_groups(df))
    assert groups == [("vote", 6, tuple(f"u{i}" for i in range(6)))]


def test_changed_follower_count_gives_two_rows(spark):
    rows = [post("solo", followers=100, friends=10), post("solo", followers=200, friends=10)]
    got = {r[4] for r in rows_of(pol.user_polarity(frame(spark, rows)))}
    assert got == {0.1, 0.05}


def test_zero_followers_sentinels(spark):
    rows = [post("x", followers=0, friends=5), post("y", followers=0, friends=0)]
    got = {r[0]: r[4] for r in rows_of(pol.user_polarity(frame(spark, rows)))}
    assert got == {"x": 9.223372036854776e16, "y": 0.0}


def test_every_label_counts(spark):
    rows = [post("m", "misinformation")] * 3 + [post("m", "mainstream")] * 2 + [post("m", "satire")]
    got = rows_of(pol.user_polarity(frame(spark, rows)))
    assert got == [("m", 50.0, 50.0, 6, 0.1)]


def test_tier_boundaries_are_strict(spark):
    polarity = spark.createDataFrame(
        [("a", 75.0, 25.0, 8, 0.5), ("b", 80.0, 20.0, 5, 0.5), ("c", 90.0, 10.0, 9, 1.0),
         ("d", 90.0, 10.0, 9, 0.0), ("e", 10.0, 90.0, 9, 0.5)],
        "user string, misinformation double, information double, tweets long, friends_followers double")
    assert [r[0] for r in rows_of(pol.polarized_users(polarity))] == ["c", "d", "e"]
    assert [r[0] for r in rows_of(pol.likely_sources(polarity))] == ["d", "e"]
    assert [r[0] for r in rows_of(pol.strong_sources(polarity))] == ["d"]
    summary = {r[0]: r[1:] for r in rows_of(pol.polarity_summary(polarity))}
    assert summary == {"polarized": (3, 2, 1), "likely_sources": (2, 1, 1), "strong_sources": (1, 1, 0)}
    tiers = rows_of(pol.polarity_tiers(polarity))
    assert sum(1 for t in tiers if t[1] == "d") == 3


def test_empty_tiers_give_zero_rows(spark):
    polarity = spark.createDataFrame(
        [("a", 50.0, 50.0, 8, 0.5)],
        "user string, misinformation double, information double, tweets long, friends_followers double")
    assert rows_of(pol.polarity_summary(polarity)) == sorted(
        [("polarized", 0, 0, 0), ("likely_sources", 0, 0, 0), ("strong_sources", 0, 0, 0)], key=repr)


def test_group_needs_six_distinct_users(spark):
    rows = [post(f"u{i % 5}", hashtags=["busy"]) for i in range(100)]
    assert rows_of(grp.hashtag_groups(frame(spark, rows))) == []


def _signs(spark, values: dict):
    return spark.createDataFrame(list(values.items()), "user string, sign int")


def _communities(spark, groups, signs, kind="hashtag", boundary="float"):
    members = group_members(spark, kind, groups)
    pairs = com.overlap_pairs(members, kind, boundary)
    return com.communities(com.eligible_members(members, kind), pairs, _signs(spark, signs), kind)


def test_only_ascii_names_form_communities(spark):
    users = [f"u{i}" for i in range(6)]
    got = rows_of(_communities(spark, {"no_news": users, "perché": users}, {}))
    assert got == []


def test_community_floor_and_anchor_users(spark):
    u = [str(i) for i in range(1, 9)]
    groups = {"a": u[:6], "c": u[:6], "b": u[:5] + ["7", "8"]}
    signs = {"1": -1, "2": -1, "3": -1, "4": -1, "5": 1, "6": 1}
    got = rows_of(_communities(spark, groups, signs))
    assert got == [(("a", "b", "c"), tuple(u[:6]), 6, "misinformation", -33.34)]


def test_no_closure_across_pairs(spark):
    r = lambda lo, hi: [f"{i:02d}" for i in range(lo, hi + 1)]
    groups = {"p": r(1, 10), "q": r(3, 12), "r": r(5, 14)}
    got = {tuple(row[0]): row[1] for row in rows_of(_communities(spark, groups, {}))}
    assert got == {("p", "q"): tuple(r(1, 10)), ("p", "q", "r"): tuple(r(3, 12)), ("q", "r"): tuple(r(5, 14))}


@pytest.mark.parametrize("boundary,expected", [("float", 0), ("exact", 2)])
def test_eighty_percent_boundary(spark, boundary, expected):
    r = lambda lo, hi: [f"{i:02d}" for i in range(lo, hi + 1)]
    members = group_members(spark, "hashtag", {"s": r(1, 20), "t": r(5, 24)})
    assert len(rows_of(com.overlap_pairs(members, "hashtag", boundary))) == expected


def test_boundary_fold_matches_the_float_rule(spark):
    sizes = [10, 15, 20, 25, 30, 35, 40]
    df = spark.createDataFrame([(n, n - n // 5) for n in sizes], "n long, overlap long")
    got = dict(rows_of(df.select("n", overlap_passes(F.col("n"), F.col("overlap")))))
    assert got == {10: True, 15: True, 20: False, 25: False, 30: True, 35: False, 40: False}


def test_sets_with_equal_java_hashes_do_not_match(spark):
    groups = {"g": ["u11", "u14", "u21", "u24", "u31", "u34"],
              "h": ["u12", "u13", "u22", "u23", "u32", "u33"]}
    members = group_members(spark, "hashtag", groups)
    assert rows_of(com.overlap_pairs(members, "hashtag")) == []


def test_user_sign_uses_busiest_row(spark):
    polarity = spark.createDataFrame(
        [("v", 80.0, 20.0, 7, 0.5), ("v", 10.0, 90.0, 2, 0.7), ("w", 50.0, 50.0, 4, 1.0)],
        "user string, misinformation double, information double, tweets long, friends_followers double")
    assert rows_of(pol.user_signs(polarity)) == [("v", -1), ("w", 1)]


def test_tie_is_misinformation_and_unknown_members_count_zero(spark):
    six = [f"m{i}" for i in range(6)]
    groups = {"a": six, "b": six}
    tie = rows_of(_communities(spark, groups, {u: (-1 if i < 3 else 1) for i, u in enumerate(six)}))
    assert [(r[3], r[4]) for r in tie] == [("misinformation", 0.0)]
    partial = rows_of(_communities(spark, groups, {u: 1 for u in six[:5]}))
    assert [(r[3], r[4]) for r in partial] == [("information", 83.33)]


def test_merged_labels_do_not_leak_between_pairs(spark):
    r = lambda lo, hi: [f"{i:02d}" for i in range(lo, hi + 1)]
    hc = communities_table(spark, "hashtag", [(["a", "b"], r(1, 10), "information")])
    mc = communities_table(spark, "mention", [(["x", "y"], r(1, 6), "information"),
                                              (["w", "z"], r(5, 10), "information")])
    got = {tuple(row[1]): row[0] for row in rows_of(com.merged_communities(hc, mc))}
    assert got == {tuple(r(1, 6)): ("#a", "#b", "@x", "@y"), tuple(r(5, 10)): ("#a", "#b", "@w", "@z")}


def test_top_communities_are_distinct_and_largest(spark):
    rows = [([f"#t{n}"], [f"u{i}" for i in range(n)], n, "information") for n in range(6, 31)] * 2
    merged = spark.createDataFrame(rows, "hashtags_mentions array<string>, users array<string>, size long, "
                                         "polarity string")
    got = rows_of(com.top_communities(merged))
    assert [r[1] for r in sorted(got)] == list(range(30, 10, -1))
    assert [r[0] for r in sorted(got)] == list(range(1, 21))


def test_missing_entity_arrays_give_no_rows(spark):
    rows = [post("n", hashtag_array=False, mention_array=False), post("m", no_user=True)]
    df = frame(spark, rows)
    assert rows_of(voc.distinct_hashtags(df)) == []
    assert [plain(r) for r in rows_of(pol.user_polarity(df))] == [("n", 0.0, 100.0, 1, 0.1)]


def test_sketches_count_empty_strings(spark):
    for values in (["", "a"], ["", None], [None], []):
        df = spark.createDataFrame([(v,) for v in values], "v string")
        assert df.agg(voc.sketch_estimate(F.col("v"))).first()[0] == len({v for v in values if v is not None})


def test_large_community_is_written_in_parts(spark, monkeypatch):
    monkeypatch.setattr(com, "USERS_PER_PART", 100)
    crowd = [f"u{i:02}" for i in range(40)]
    small = [([f"m{i}"], crowd[i:i + 6], "information") for i in range(30)]
    hashtags = communities_table(spark, "hashtag", [(["big", "wide"], crowd, "information"), (["few"], crowd[:5], "information")])
    found = com.overlap_pair_rows(hashtags, communities_table(spark, "mention", small)).collect()
    want = [(["big", "wide"], crowd, labels, users, "information", 6) for labels, users, _ in small]
    want.append((["few"], crowd[:5], ["m0"], crowd[:6], "information", 5))
    want.append((["few"], crowd[:5], ["m1"], crowd[1:7], "information", 4))
    assert sorted(map(tuple, found)) == sorted(want)
