import hashlib
import os

import zstandard

from spreadlens.llm import warc


def test_archives_hold_every_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 1000)
    long = "<p>équal</p>\r\n\r\n" * 20
    pages = [(9, "http://a/ b\n", long), (4, None, long), (7, "http://c", long), (1, "http://d", None), (2, "http://e", ""),
             (3, "http://f", "short"), (5, "http://g", "short"), (6, "http://h", "x" * 2_000_000), (8, "u", "€" * 50)]
    df = spark.createDataFrame([(*p, "x", 0) for p in pages], "page_id long, url string, html string, digest string, id int")
    index = warc.write_archives(df.repartition(2), str(tmp_path))
    got = {r["record_id"]: r for r in warc.read_records(index).collect()}
    assert len(got) == len(pages)
    for i, _, html in pages:
        payload = (html or "").encode()
        first = 4 if html == long and i != 4 else None
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (got[i]["record_type"], got[i]["refers_to"]) == ("revisit" if first else "response", first)
        assert got[i]["payload"] == (None if first else payload)

    for name in (n for n in os.listdir(tmp_path) if n.endswith(".zst")):
        data = (tmp_path / name).read_bytes()
        at = 0
        for packed, size in warc.seek_table(data):
            assert len(zstandard.ZstdDecompressor().decompress(data[at:at + packed])) == size
            at += packed
        assert zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read().count(b"WARC/1.1") > 0


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_records(warc.write_archives(pages, str(tmp_path))).collect() == []
