import random
from collections import Counter
from itertools import combinations

import pytest

from spreadlens.llm import spelling


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    return a != b and (any(b[:i] + b[i + 1:] == a for i in range(len(b))) if len(a) < len(b)
                       else len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)


def direct_variants(counts, min_count=3, dominance=2):
    counts = {w: n for w, n in counts.items() if n >= min_count and len(w) >= 5}
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= dominance * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


@pytest.mark.parametrize("letters, size", [("ab", 500), ("abcdeé", 900), ("天地玄黄宇宙", 500)])
def test_variants_equal_a_direct_comparison(spark, letters, size):
    """Few letters give words with repeated bigrams, many ties and long chains."""
    rng = random.Random(5)
    words = {"".join(rng.choice(letters) for _ in range(rng.randrange(4, 10))) for _ in range(size)}
    words |= {w[:i] + w[i + 1:] for w in list(words)[:100] for i in (0, len(w) // 2, len(w) - 1)} | {"a" * 300, "a" * 301}
    counts = {w: rng.choice([1, 3, 4, 8, 8, 20, 50, 400]) for w in words}
    rows = [(w, n, "clash", 0) for w, n in counts.items()] + [(None, 9, "clash", 0), ("abab" * 3, 2, "clash", 0), ("abab" * 3, 5, "clash", 0)]
    counts["abab" * 3] = counts.get("abab" * 3, 0) + 7
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n int, form string, key int"))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == direct_variants(counts)


def test_words_of_whole_texts(spark):
    texts = [None, "", "Über ÜBER Straße straße, naïve-Naïve x9word ×÷word", "hello " * 100_000, "Hello\nhello"]
    got = {tuple(r) for r in spelling.word_counts(spark.createDataFrame([(t, 1) for t in texts], "text string, n int")).collect()}
    assert got == {("straße", 2), ("naïve", 2), ("×÷word", 1), ("hello", 100_002)}


def test_pivots_are_the_rarest_bigrams_apart():
    rng = random.Random(1)
    for _ in range(300):
        prefix = [(rng.randrange(9), at) for at in rng.sample(range(7), rng.randrange(3, 7))]
        cost = dict((at, total) for total, at in prefix)
        found = spelling.pivots(prefix)
        assert abs(found[0] - found[1]) > 1
        assert sum(cost[at] for at in found) == min(cost[a] + cost[b] for a, b in combinations(cost, 2) if abs(a - b) > 1)


def test_no_words(spark):
    assert spelling.spelling_variants(spelling.word_counts(spark.createDataFrame([], "text string"))).collect() == []
