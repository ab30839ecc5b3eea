import random

from spreadlens.operators import components


def labels(df):
    return {r["node"]: r["component"] for r in df.collect()}


def test_shuffled_chain_is_one_component_in_few_rounds(spark, monkeypatch):
    rounds = []
    step = components._large_star
    monkeypatch.setattr(components, "_large_star", lambda e: rounds.append(1) or step(e))
    names = [f"tag{i:04d}" for i in range(1024)]
    random.Random(3).shuffle(names)
    edges = spark.createDataFrame(list(zip(names, names[1:])), "a string, b string")
    got = labels(components.component_labels(edges, "a", "b"))
    assert len(got) == 1024 and set(got.values()) == {"tag0000"}
    assert len(rounds) <= 16


def test_random_graph_matches_a_local_search(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(120), rng.randrange(120)) for _ in range(90)] + [(7, 7), (None, 3), (5, None)]
    near = {}
    for a, b in pairs:
        if None not in (a, b) and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    want = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            n = todo.pop()
            if n not in want:
                want[n] = start
                todo += near[n]
    edges = spark.createDataFrame(pairs + pairs[:20], "a long, b long")
    assert labels(components.component_labels(edges, "a", "b")) == want


def test_no_edges(spark):
    assert labels(components.component_labels(spark.createDataFrame([], "a long, b long"), "a", "b")) == {}
