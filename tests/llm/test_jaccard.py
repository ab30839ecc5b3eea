import random
import re
from itertools import combinations

import pytest

from spreadlens.llm import jaccard


def direct_set(text, words=3):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(max(len(found) - words + 1, min(len(found), 1)))}


def direct_components(rows):
    sets = [direct_set(text) for _, text in rows]
    group = [i for i, _ in rows]
    for a, b in combinations(range(len(rows)), 2):
        if group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return sorted((i, len(s), g) for (i, _), s, g in zip(rows, sets, group))


def made_up_texts(rng):
    word = lambda: f"w{rng.randrange(3000)}"
    passage = [word() for _ in range(45)]
    texts = [None, "", " \n", "one", "ONE", "one two", "a b c", "a  B\tc", "x " * 30_000]
    for n in (9, 11, 12, 20, 40, 90, 300):
        for _ in range(4):
            base = [word() for _ in range(n)]
            for _ in range(6):  # a chain of edits: its ends differ more than neighbours do
                texts.append(" ".join(base))
                base = list(base)
                for _ in range(max(1, n // 70)):
                    base[rng.choice([0, -1, rng.randrange(n)])] = word()
    for n in (2, 4, 8, 30):  # texts that share a long passage
        texts += [" ".join(passage + [word() for _ in range(n)]) for _ in range(25)]
    return texts + texts[:20]


@pytest.mark.parametrize("common", [64, 1])
def test_components_equal_a_direct_comparison(spark, monkeypatch, common):
    """With a low limit, most segments are common, and neighbourhoods must find the links."""
    monkeypatch.setattr(jaccard, "COMMON_GROUPS", common)
    rng = random.Random(common)
    texts = made_up_texts(rng)
    rng.shuffle(texts)
    rows = [(3 * i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(i, t, "clash", 0) for i, t in rows], "doc_id long, text string, node string, size int")
    assert sorted(tuple(r) for r in jaccard.similar_documents(df).collect()) == direct_components(rows)


def test_similar_sizes_share_a_scheme_with_enough_segments():
    for a in range(9, 400):
        for b in range(max(a, 10), 10 * a // 9 + 1):
            shared = set(jaccard.schemes(a, 90)) & set(jaccard.schemes(b, 90))
            assert shared and all(jaccard.scheme_of(band, 90)[0] >= (a + b) * 10 // 190 for band in shared)


def test_repeated_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(5, "a b c d"), (5, "a b c d"), (2, "a b c d"), (7, None), (7, None)], "doc_id long, text string")
    assert sorted(map(tuple, jaccard.similar_documents(df).collect())) == [(2, 2, 2), (5, 2, 2), (5, 2, 2), (7, 0, 7), (7, 0, 7)]
    assert jaccard.similar_documents(df.limit(0)).collect() == []


def test_a_large_group_of_near_copies_has_few_edges(spark, monkeypatch):
    rng = random.Random(9)
    base = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(300):  # made-up copies on both sides of the threshold
        copy = list(base)
        for place in rng.sample(range(3, 297), rng.choice([2, 3, 3])):
            copy[place] = f"x{rng.random()}"
        texts.append(" ".join(copy))
    edges = []

    def counted(table, *names, find=jaccard.component_labels):
        edges.append(table.count())
        return find(table, *names)

    monkeypatch.setattr(jaccard, "component_labels", counted)
    rows = list(enumerate(texts))
    got = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in got) == direct_components(rows)
    assert edges[-1] < 1.1 * len(texts)
