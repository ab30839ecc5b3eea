import random
import re
from collections import Counter

from spreadlens.llm import contamination as con


def grams(text):
    w = re.findall(r"\w+", (text or "").lower())
    return [tuple(w[i:i + 5]) for i in range(len(w) - 4)]


def test_finds_what_sliding_every_window_finds(spark):
    rng = random.Random(6)
    prose = lambda n: [rng.choice("abcdefghij") + str(rng.randrange(60)) for _ in range(n)]
    items = [prose(n) for n in (5, 8, 20, 20, 33, 60)] + [["again"] * 30, prose(3), []]
    texts = [None, "", "one two", " ".join(items[3])]
    for i, item in enumerate(items[:7] * 6):
        copy = list(item)
        for _ in range(i // 7 // 2):
            copy[rng.randrange(len(copy))] = "edited"
        texts.append("; ".join(prose(rng.randrange(80)) + [w.upper() for w in copy] + prose(rng.randrange(5000 if i == 9 else 90))))
    texts += [" ".join(prose(200)) for _ in range(20)]

    want = {}
    for d, text in enumerate(texts):
        have = grams(text)
        for k, item in enumerate(items):
            wanted = Counter(grams(" ".join(item)))
            size = sum(wanted.values())
            for at in range(max(1, len(have) - size + 1)) if size and have else ():
                found = Counter(have[at:at + size])
                similarity = sum((found & wanted).values()) / sum((found | wanted).values())
                if similarity >= 0.8:
                    want[d, k] = max(similarity, want.get((d, k), 0))
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, size int, item string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(99, None)], "item_id long, text string")
    rows = con.contaminated_passages(docs, benchmark).collect()
    assert {(r[0], r[1]): round(r[2], 9) for r in rows} == {k: round(v, 9) for k, v in want.items()}
    assert len(want) > 15
    clean = {r["doc_id"] for r in con.drop_contaminated(docs, benchmark).collect()}
    assert clean == set(range(len(texts))) - {d for d, _ in want}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert con.contaminated_passages(docs, none).collect() == []
    assert con.contaminated_passages(docs.limit(0), none).collect() == []
