import random
import re
from collections import Counter

from spreadlens.llm import quality


def direct_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_statistics_match_a_direct_count(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a a a a", "é€😀 # <b>\r\n\x0bx y", "same\nsame\n \n same\nsame"]
    texts += [" ".join(rng.choice("abcdefgh") + rng.choice(["", "\n", "$"]) for _ in range(n)) for n in range(1, 200, 3)]
    texts.append(" ".join(str(rng.randrange(200)) for _ in range(30_000)))
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, id string")
    got = {r[0]: tuple(r)[1:6] for r in quality.judge_documents(docs).collect()}
    assert got == {i: direct_statistics(t) for i, t in enumerate(texts)}


def test_repeated_windows_are_found_beside_one_with_a_close_hash(spark):
    text = "a b 1311577 a b 2863090 a b 1311577"  # the hashes of both windows share their first 38 bits
    docs = spark.createDataFrame([(1, text, "h")], "doc_id long, text string, source string")
    assert quality.judge_documents(docs).first()["n_repeat_words"] == 6


def test_common_lines_go_and_depleted_documents_are_rejected(spark):
    own = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    notice = " ".join(f"notice{j}" for j in range(55))
    rows = [(i, f"{own(i)}\n{notice} ", "h", "v") for i in range(30)]           # half notice, half own
    rows += [(100 + i, f"{notice}\n unique{i}", "h", "v") for i in range(5)]     # nearly all notice
    rows += [(200 + i, own(999), "h", "v") for i in range(40)]                   # exact copies
    rows += [(300, f"{notice}\nmore", "other", "v"), (301, None, None, None)]    # rare on its own host
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, hash string")
    kept = {r["doc_id"]: r["text"] for r in quality.filter_documents(docs).collect()}
    assert set(kept) == {*range(30), *range(200, 240), 300}
    assert kept[0] == f"{own(0)}\n{notice} " and kept[1] == own(1)


def test_a_common_line_stays_in_a_document_that_is_kept(spark):
    rows = [(0, "shared notice", "h")] + [(i, " ".join(f"w{i}x{j}" for j in range(60)) + "\nshared notice", "h") for i in range(1, 30)]
    kept = quality.filter_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert [r["doc_id"] for r in kept if "shared notice" in r["text"]] == [1]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert quality.filter_documents(docs).collect() == []
