import itertools
import random

from spreadlens.llm import chat

# The conversations here are made up for the test.


def cheapest(roles):
    """Try every choice for every turn."""
    def go(state, rest):
        if not rest:
            return 0.0
        role, best = rest[0], float("inf")
        if state == role:
            best = 1.0 + go(state, rest[1:])
        for end in chat.LEGAL[state]:
            best = min(best, (0.0 if end == role else 2.0) + go(end, rest[1:]))
            if role in chat.LEGAL[end]:
                best = min(best, 1.5 + go(role, rest[1:]))
        return best
    return go("start", roles)


def cost(plan):
    return sum({"keep": 0, "merge": 1, "relabel": 2}[a] + 1.5 * len(i) for _, a, i in plan)


def legal(plan):
    state = "start"
    for role, action, inserted in plan:
        for r in (*inserted, role) if action != "merge" else ():
            assert r in chat.LEGAL[state]
            state = r
        assert state == role


def test_repair_is_the_cheapest(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK", 3)
    rng = random.Random(2)
    roles = ["user", "assistant", "system", None, "tool"]
    talks = [list(c) for n in (1, 2) for c in itertools.product(roles, repeat=n)]
    talks += [[rng.choice(roles) for _ in range(rng.randrange(3, 8))] for _ in range(60)]
    rows = [(c, n, r and r.upper(), f"c{c}t{n}", 0) for c, talk in enumerate(talks) for n, r in enumerate(talk)]
    rng.shuffle(rows)
    rows += [(None, None, None, None, 1), (None, None, None, None, 1)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, position int")
    found = {}
    for r in sorted(chat.format_conversations(df).collect(), key=lambda r: r["position"]):
        found.setdefault(r["conv_id"], []).append(r)
    assert len(found) == len(talks) + 1 and len(found[None]) == 2
    for c, talk in enumerate(talks):
        plan = [(r["role"], r["action"], r["inserted"]) for r in found[c]]
        legal(plan)
        assert cost(plan) == cheapest(talk), talk
        text = "".join(r["rendered"] for r in found[c])
        assert [w for w in text.split() if w.startswith("c")] == [f"c{c}t{n}" for n in range(len(talk))]


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.format_conversations(df).collect() == []
