import random

import xxhash

from spreadlens.llm import simhash as sh


def direct_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in words).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprint_and_groups_match_all_pairs(spark):
    rng = random.Random(1)
    vocabulary = [f"Wort{i}é" for i in range(400)]
    texts = [None, "", " \t\n", "one", "one two", "one two three", " x y", "a " * 40_000]
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(300)]
        for _ in range(6):
            base = list(base)
            base[rng.randrange(300)] = "changed"
            texts.append(" ".join(base))
    rows = [(i * 7 + 5, t, "clash", 1) for i, t in enumerate(texts)] + [(5, None, "repeat", 2)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string, component int")

    fps = [(i, direct_fingerprint(t)) for i, t, *_ in rows]
    group = {i: i for i, _ in fps}
    changed = True
    while changed:
        changed = False
        for i, x in fps:
            for j, y in fps:
                if (x ^ y).bit_count() <= 3 and group[j] < group[i]:
                    group[i], changed = group[j], True
    got = sorted((r[0], r[1] % 2**64, r[2]) for r in sh.near_duplicates(docs).collect())
    assert got == sorted((i, x, group[i]) for i, x in fps)
    assert len(set(group.values())) < len(group)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sh.near_duplicates(docs).collect() == []


def test_every_link_within_the_distance_is_connected(spark):
    rng = random.Random(2)
    base = rng.getrandbits(63)
    points = {base}
    for _ in range(60):
        points.add(rng.choice(sorted(points)) ^ sum(1 << b for b in rng.sample(range(63), 3)))
    nodes = spark.createDataFrame([(p,) for p in points], "fp long")
    labels = {r["node"]: r["component"]
              for r in sh.component_labels(sh.linked_fingerprints(nodes, 3, 2), "a", "b").collect()}
    assert set(labels) == points and set(labels.values()) == {min(points)}


def test_linked_groups_have_one_edge(spark):
    rng = random.Random(6)
    base = rng.getrandbits(63)
    points = {base ^ sum(1 << b for b in rng.sample(range(30), 2)) for _ in range(600)}
    edges = sh.linked_fingerprints(spark.createDataFrame([(p,) for p in points], "fp long"), 3, 2).collect()
    assert len({frozenset(e) for e in edges}) == len(edges)
