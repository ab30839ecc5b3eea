import math
import random
from collections import Counter

from pyspark.sql import functions as F

from spreadlens.llm import urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_rules_and_parts(spark):
    cases = {
        "https://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://x.example.com/de/a#b": ("x.example.com", "/de/a", "example.com/de/", "block"),
        "http://a.org/fr/://z": ("a.org", "/fr/://z", "org/fr/", "allow"),
        "//a.org/fr/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, "block"),
        "x://ÀB.org?/fr/": ("Àb.org", "", None, None), "http://a.net": ("a.net", "", None, None),
    }
    df = spark.createDataFrame([(u, "x", 1) for u in [*cases, "", None]], "address string, host string, gram int")
    got = {r["url"]: r for r in urls.judge_urls(df, RULES, url_col="address").collect()}
    assert set(got) == set(cases)
    for url, (host, path, rule, verdict) in cases.items():
        assert (got[url]["host"], got[url]["path"], got[url]["rule"]) == (host, path, rule)
        assert got[url]["verdict"] == verdict if verdict else got[url]["verdict"] in ("allow", "block")


def test_model_tells_held_back_urls_apart(spark):
    rng = random.Random(3)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(12))
    good, bad = "abcdefg", "stuvwxyz"
    rows = [(f"http://a.org/fr/{word(good)}",) for _ in range(300)] + [(f"http://a.net/fr/{word(bad)}",) for _ in range(300)]
    rows += [(f"http://a.com/fr/{word(letters)}",) for letters in (good, bad) for _ in range(100)]
    got = urls.judge_urls(spark.createDataFrame(rows, "url string"), RULES).where("rule is null").collect()
    right = sum((r["verdict"] == "allow") == (r["path"][4] in good) for r in got)
    assert right >= 0.97 * len(got)


def test_likelihoods_match_a_direct_computation(spark):
    texts = [("abcab.c", True), ("bca", True), ("cab/9", False)]
    df = spark.createDataFrame(texts, "url string, allowed boolean")
    grams = df.select("allowed", F.explode(urls.trigrams(F.col("url"))).alias("gram"))
    ratios = spark.range(1).select(urls.log_ratios(grams).alias("r")).first()["r"]

    def chance(kind, a, b, c):
        code = lambda x: urls.ALPHABET.find("0" if x.isdigit() else x) + 1
        seen = Counter()
        for t, allowed in texts:
            if allowed == kind:
                t = [0, 0, *map(code, t)]
                for i in range(2, len(t)):
                    seen.update([("c", t[i]), "all", ("bc", *t[i - 1:i + 1]), ("b", t[i - 1]), ("abc", *t[i - 2:i + 1]), ("ab", *t[i - 2:i])])
        p = 1 / urls.SYMBOLS
        for part, whole in ((("c", c), "all"), (("bc", b, c), ("b", b)), (("abc", a, b, c), ("ab", a, b))):
            p = (seen[part] + 4 * p) / (seen[whole] + 4)
        return p

    for a, b, c in [(1, 2, 3), (0, 0, 1), (3, 1, 2), (9, 9, 9)]:
        want = math.log(chance(True, a, b, c)) - math.log(chance(False, a, b, c))
        assert abs(ratios[(a * urls.SYMBOLS + b) * urls.SYMBOLS + c] - want) < 1e-9


def test_empty_table(spark):
    assert urls.judge_urls(spark.createDataFrame([], "url string"), RULES).collect() == []
