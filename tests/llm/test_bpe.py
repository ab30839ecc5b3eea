import base64
import glob
import os
import random

import pytest
import tiktoken

from spreadlens.llm import bpe

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe{kind}_50k.tiktoken") for kind in ("", "_multi")]
ODD = [None, "", " ", "\n\n  x", "a" * 3000, "don't  STOP'll", "naïve café 北京 😀👩‍👩‍👧 ​\x00", "<|endoftext|>", "1234567890 ½",
       "\r\n\t tab", "=" * 700, "the " * 30_000]


def reference(path):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("path", FILES)
def test_equals_the_reference_tokenizer(path):
    rng = random.Random(9)
    texts = [t or "" for t in ODD]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 1200), rng.randrange(0x4E00, 0x4F00)]))
                      for _ in range(60)) for _ in range(300)]
    texts += ["".join(rng.choice("etaoinshr") for _ in range(rng.randrange(40))) for _ in range(3000)]
    texts += [open(f, encoding="utf-8").read() for f in glob.glob(os.path.join(os.path.dirname(bpe.__file__), "*.py"))]
    own, other = bpe.Tokenizer(bpe.read_vocabulary(path)), reference(path)
    for text in texts:
        ids = own.encode(text)
        assert memoryview(ids).cast("I").tolist() == other.encode_ordinary(text)
        assert own.decode(ids) == text


def test_limits_on_what_is_kept_do_not_change_results(monkeypatch):
    monkeypatch.setattr(bpe, "MAX_PIECES", 3)
    monkeypatch.setattr(bpe, "MAX_STATES", 20)
    own, other = bpe.Tokenizer(bpe.read_vocabulary(FILES[0])), reference(FILES[0])
    text = "several different words, one after another, over and over"
    assert memoryview(own.encode(text)).cast("I").tolist() == other.encode_ordinary(text)


def test_stream_holds_back_incomplete_characters():
    own = bpe.Tokenizer(bpe.read_vocabulary(FILES[0]))
    ids = own.encode("x👩‍👧é")
    parts = list(own.decode_stream(ids[i:i + 4] for i in range(0, len(ids), 4)))
    assert "".join(parts) == "x👩‍👧é" and "�" not in "".join(parts)


def test_columns(spark):
    vocabulary = bpe.read_vocabulary(FILES[0])
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, ids string")
    ids = docs.select("doc_id", bpe.encoded(docs.text, vocabulary).alias("ids"))
    assert {r[0]: r[1] for r in ids.select("doc_id", bpe.decoded(ids.ids, vocabulary)).collect()} == {
        i: t or "" for i, t in enumerate(ODD)}
    both = docs.select("doc_id", bpe.round_trip(docs.text, vocabulary).alias("c")).select("doc_id", "c.ids", "c.decoded")
    assert {r[0]: r[2] for r in both.collect()} == {i: t or "" for i, t in enumerate(ODD)}
    assert both.select("doc_id", "ids").exceptAll(ids).count() == 0
    assert ids.limit(0).collect() == both.limit(0).collect() == []
