import random

from pyspark.sql import functions as F

from spreadlens.llm import lines


def direct_shingles(line):
    line = line.strip(" ").lower()
    return {line[i:i + 5] for i in range(len(line) - 4)} if len(line) >= 20 else {line} if line else None


def test_keeps_one_line_of_each_group_of_similar_lines(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghijk") for _ in range(rng.randrange(2, 9)))
    pool = ["tiny", "", "  ", "é" * 25, "x" * 5000]
    for _ in range(30):
        base = [word() for _ in range(40)]
        pool.append(" ".join(base))
        for _ in range(4):
            base = list(base)
            base[rng.randrange(40)] = word()
            pool.append(" ".join(base).upper() + " ")
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 6))) for _ in range(120)] + [None, ""]
    rows = [(i * 3, t, "clash", 0) for i, t in enumerate(texts)] + [(0, texts[0], "clash", 0)]

    places = [(i, n, s) for i, t, *_ in rows[:-1] for n, line in enumerate((t or "").split("\n")) if (s := direct_shingles(line))]
    group = list(range(len(places)))
    for i, (_, _, x) in enumerate(places):
        for j in range(i):
            if group[i] != group[j] and len(x & places[j][2]) >= 0.8 * len(x | places[j][2]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    gone = {(p[0], p[1]) for k, p in enumerate(places) if group[k] != k}
    want = {}
    for i, t, *_ in rows:
        left = None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if (i, n) not in gone)
        if not t or left.split():
            want[i] = left

    docs = spark.createDataFrame(rows, "doc_id long, text string, hash string, bucket int")
    got = [(r["doc_id"], r["text"]) for r in lines.drop_duplicate_lines(docs).collect()]
    assert dict(got) == want and len(got) == len(want) + 1
    assert gone


def test_one_changed_character_leaves_a_line_similar(spark):
    rng = random.Random(3)
    texts = []
    for alphabet in ("abcdefghijklmnopqrstuvwxyz    ", "天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往秋收冬藏"):  # made-up lines
        for _ in range(20):
            line = "x" + "".join(rng.choice(alphabet) for _ in range(78)) + "x"
            texts += [line, line[:40] + "é" + line[41:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"] for r in lines.drop_duplicate_lines(docs).collect()} == set(range(0, 80, 2))


def test_short_lines_at_the_threshold_share_a_band(spark):
    rng = random.Random(5)
    pairs = []
    for i in range(3000):
        text = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(24))
        pairs += [(i, text[:22]), (i, text[2:])]  # 16 of 20 shingles are shared
    table = spark.createDataFrame(pairs, "pair int, line string")
    bands = lines.signatures(table).select("hash", F.posexplode("bands"))
    found = (table.withColumn("hash", F.xxhash64("line")).join(bands, "hash").groupBy("pair", "pos")
             .agg(F.count_distinct("col").alias("n")).where("n = 1").select("pair").distinct().count())
    assert found >= 0.997 * 3000


def test_unlike_lines_of_one_language_seldom_share_a_bucket(spark):
    rng = random.Random(7)
    syllables = ["".join(rng.choice("abcdefghijk") for _ in range(3)) for _ in range(24)]
    rows = [(" ".join(rng.choice(syllables) for _ in range(100)),) for _ in range(60)]  # made-up lines
    bands = lines.signatures(spark.createDataFrame(rows, "line string")).select("hash", F.posexplode("bands"))
    sizes = [r["count"] for r in bands.groupBy("pos", "col").count().collect()]
    assert sum(n for n in sizes if n > 1) < 0.25 * sum(sizes)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lines.drop_duplicate_lines(docs).collect() == []
