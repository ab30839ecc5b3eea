"""Removal of repeated and nearly repeated lines across documents by MinHash.

Lines are compared trimmed and in lower case.  A line's shingles are the
``SHINGLE_CHARS`` characters from every position on, spaces included, and two
lines count as the same if the Jaccard similarity of their shingle sets is at
least ``min_similarity``.

Equal lines are one node however often they occur.  Short lines, under
``min_chars`` characters, only count as the same if they are equal.  MinHash signatures over
the shingles are cut into bands, and lines that share a band fall into the
same bucket: 14 bands of 4 find a pair at similarity 0.8 with probability
0.999, and more similar ones nearly always.  Short shingles also bring many
different lines together; a line stays in a bucket only if its signature agrees
there with another one about as often as those of similar lines do.  Each line
is checked against one centre of its bucket, another one in each band, and
linked lines are joined into components.  Lines still apart from their centre's component are
checked against all members of other components, so no link of a bucket is
lost, yet a large bucket of near copies never yields all of its pairs.  The
first line of each component stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlens.llm.bitmap import hash_filter, may_hold
from spreadlens.operators.components import component_labels
from spreadlens.sources.workspace import discard, materialize

SHINGLE_CHARS = 5
BANDS = 14
#: Rows of a band: 16 bits of each, so that a band fills a 64-bit number.
BAND_ROWS = 4
#: The 64-bit words of a line's sketch: the last 4 bits of every row of its signature.
SKETCH = [f"sketch{i}" for i in range(-(-BANDS // 4))]
#: One odd factor per row; the products order the shingles.
FACTORS = np.random.default_rng(5).integers(0, 1 << 31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
#: Characters whose hashes are ordered at once, few enough for a processor's cache.
CHUNK_CHARS = 1 << 16


def shingle_sets(lines: list[str]) -> list[np.ndarray]:
    """The different hashes of each line's character shingles; a line shorter
    than a shingle is one itself."""
    if not lines:
        return []
    lines = [line.ljust(SHINGLE_CHARS, "\0") for line in lines]
    hashes, firsts = shingle_hashes(lines, np.cumsum([len(line) for line in lines]))
    return [np.unique(part) for part in np.split(hashes.view(np.int32), firsts[1:])]


def with_shingles(texts: DataFrame) -> DataFrame:
    """``a, shingles, parity``: each line's shingle set, and 512 bits of which
    every shingle flips one."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = shingle_sets(batch["line"].tolist())
            bits = [np.packbits(np.bincount(x & 511, minlength=512) & 1).view(np.int64) for x in sets]
            yield pd.DataFrame({"a": batch["a"], "shingles": pd.Series(sets, batch.index, object), "parity": pd.Series(bits, batch.index, object)})

    return texts.select("a", "line").mapInPandas(cut, "a long, shingles array<int>, parity array<long>")


def similar_texts(one: Column, other: Column, min_similarity: float) -> Column:
    """Whether the shingle sets of two lines are similar enough."""
    @F.pandas_udf("boolean")
    def near(one: pd.Series, other: pd.Series) -> pd.Series:
        pairs = zip(shingle_sets(one.tolist()), shingle_sets(other.tolist()))
        counts = [(len(x) + len(y), len(np.intersect1d(x, y, assume_unique=True))) for x, y in pairs]
        return pd.Series([shared >= min_similarity * (both - shared) for both, shared in counts], dtype=bool)

    return near(one, other)


def numbered_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, copy, line_no, line`` for every line that is not blank; ``copy``
    tells apart texts that share an id."""
    whole = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("copy"), F.col(text_col).alias("text"))
    return (whole.select("id", "copy", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).withColumn("line", F.trim("line"))
            .where(F.col("line") != "").withColumn("line", F.lower("line")))


def duplicate_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    min_chars: int = 20, min_similarity: float = 0.8) -> DataFrame:
    """``id, copy, removed``: the positions of the lines to remove from each
    document that has any.

    The first line of a component, by id and position, stays; the others go.
    Lines under ``min_chars`` characters have too few shingles to be compared by
    them and go only if they are equal.  Null and empty texts have no lines.  Rows that repeat id and text
    count as one document.
    """
    lines = numbered_lines(docs, id_col, text_col)
    places = materialize(lines.select("id", "copy", "line_no", F.xxhash64("line").alias("hash")), "lines")
    labels, joined = line_groups(lines.where(F.length("line") >= min_chars), min_similarity)
    grouped = (places.join(labels.toDF("hash", "group"), "hash", "left").withColumn("group", F.coalesce("group", "hash"))
               .join(joined.toDF("group", "component"), "group", "left")
               .select(F.struct("id", "copy", "line_no").alias("place"), F.coalesce("component", "group").alias("component")))
    first = (grouped.groupBy("component").agg(F.min("place").alias("first"), F.max("place").alias("last"))
             .where(F.col("first") != F.col("last")).drop("last"))
    return (grouped.join(first, "component").where(F.col("place") != F.col("first"))
            .groupBy("place.id", "place.copy").agg(F.collect_set("place.line_no").alias("removed")))


def line_groups(lines: DataFrame, min_similarity: float) -> tuple[DataFrame, DataFrame]:
    """Components of similar lines, as two tables ``node, component``: one for
    the hashes of lines, and one that joins components of the first."""
    signed = materialize(signatures(lines), "signatures")
    buckets = materialize(shared_buckets(signed, min_similarity), "buckets")
    discard(signed)
    nearest = F.min(F.col("a").bitwiseXOR(F.col("bucket"))).bitwiseXOR(F.col("bucket"))
    centres = buckets.groupBy("bucket").agg(nearest.alias("b"))
    stars = materialize(buckets.join(centres, "bucket").where(F.col("a") != F.col("b")).select("bucket", "a", "b"), "candidates")

    wanted = materialize(buckets.select("a").distinct(), "wanted")
    texts = materialize(
        lines.withColumn("a", F.xxhash64("line")).where(may_hold(hash_filter(wanted), F.col("a")))
        .join(wanted, "a", "left_semi").groupBy("a").agg(F.first("line").alias("line")), "texts")
    discard(wanted)

    sketches = buckets.select("a", *SKETCH).distinct()
    pairs = likely_pairs(stars.select("a", "b").distinct(), sketches, min_similarity)
    labels = materialize(component_labels(verified(pairs, texts, min_similarity), "a", "b"), "labels")
    return labels, component_labels(bridges(stars, labels, texts, sketches, min_similarity), "group", "other")


def bridges(stars: DataFrame, labels: DataFrame, texts: DataFrame, sketches: DataFrame, min_similarity: float) -> DataFrame:
    """``group, other``: components that a pair of similar lines in one bucket
    connects.

    A line outside the component of its bucket's centre needs just one similar
    line inside it, so that search ends at the first.  What remains are the
    pairs among the lines outside.  Shingles are only fetched for lines that
    the sketches leave a partner.
    """
    group_of = lambda line, name: labels.select(F.col("node").alias(line), F.col("component").alias(name))
    sets = materialize(with_shingles(texts), "shingles")
    placed = materialize(
        stars.join(group_of("a", "group"), "a", "left").join(group_of("b", "main"), "b", "left")
        .select("bucket", "a", F.coalesce("group", "a").alias("group"), "b", F.coalesce("main", "b").alias("main")), "placed")
    apart = materialize(placed.where(F.col("group") != F.col("main")).select("bucket", "a", "group", "main").join(sketches, "a"), "apart")
    inside = (placed.where(F.col("group") == F.col("main")).select("bucket", "a")
              .unionByName(placed.select("bucket", F.col("b").alias("a")).distinct())
              .join(apart.select("bucket").distinct(), "bucket", "left_semi").join(sketches, "a"))

    near = similar(F.col("shingles"), F.col("others"), F.col("parity"), F.col("other_parity"), min_similarity)
    likely = materialize(with_partner(apart, inside, F.lit(True), min_similarity), "likely")
    # A component's lines are compared once, not in every bucket that they share.
    members = (with_partner(inside, likely, F.lit(True), min_similarity).select("bucket", "a")
               .join(likely.select("bucket", F.col("main").alias("component")).distinct(), "bucket").select("component", "a").distinct()
               .join(sets, "a").select("component", F.col("shingles").alias("others"), F.col("parity").alias("other_parity")))
    to_main = (likely.select("a", "group", "main").distinct().join(sets, "a")
               .join(members, (F.col("main") == F.col("component")) & near, "left_semi").select("group", F.col("main").alias("other")))

    outside = materialize(with_partner(apart, apart, F.col("one.group") != F.col("other.group"), min_similarity)
                          .select("bucket", "a", "group").join(sets, "a"), "outside")
    others = outside.select("bucket", F.col("group").alias("other"), F.col("shingles").alias("others"), F.col("parity").alias("other_parity"))
    among = outside.join(others, "bucket").where((F.col("group") < F.col("other")) & near).select("group", "other")
    return to_main.unionByName(among).distinct()


def with_partner(rows: DataFrame, partners: DataFrame, cond: Column, min_similarity: float) -> DataFrame:
    """The rows with a partner in their bucket that the sketches allow."""
    one, other = (lambda name: F.col(f"one.{name}")), (lambda name: F.col(f"other.{name}"))
    return rows.alias("one").join(
        partners.alias("other"), (one("bucket") == other("bucket")) & (one("a") != other("a")) & cond
        & may_be_similar([one(s) for s in SKETCH], [other(s) for s in SKETCH], min_similarity), "left_semi")


def may_be_similar(one: list[Column], other: list[Column], min_similarity: float) -> Column:
    """Whether two sketches differ in no more rows than those of similar lines.

    A row differs with the probability of the lines' distance, less the one time
    in 16 when 4 bits agree by chance.  The limit lies four standard deviations
    above that, which rules out one of 10,000 pairs right at ``min_similarity``.
    """
    rows = BANDS * BAND_ROWS
    differ = (1 - min_similarity) * 15 / 16
    most = rows * differ + 4 * (rows * differ * (1 - differ)) ** 0.5

    def differing(x: Column, y: Column) -> Column:
        halves = x.bitwiseXOR(y).bitwiseOR(F.shiftrightunsigned(x.bitwiseXOR(y), 2))
        return F.bit_count(halves.bitwiseOR(F.shiftrightunsigned(halves, 1)).bitwiseAND(F.lit(0x1111111111111111)))

    return sum((differing(x, y) for x, y in zip(one, other)), F.lit(0)) <= most


def likely_pairs(pairs: DataFrame, sketches: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose sketches allow that they are similar."""
    others = sketches.select(F.col("a").alias("b"), *[F.col(s).alias(f"other_{s}") for s in SKETCH])
    return (pairs.join(sketches, "a").join(others, "b")
            .where(may_be_similar([F.col(s) for s in SKETCH], [F.col(f"other_{s}") for s in SKETCH], min_similarity)).select("a", "b"))


def similar(one: Column, other: Column, parity: Column, other_parity: Column, min_similarity: float) -> Column:
    """Whether two sets are similar enough.

    Sizes too different rule it out at once.  So do the parity bits: each one in
    which they differ stands for at least one shingle that only one line has.
    """
    shared = F.size(F.array_intersect(one, other))
    both = F.size(one) + F.size(other)
    apart = sum((F.bit_count(F.get(parity, F.lit(i)).bitwiseXOR(F.get(other_parity, F.lit(i)))) for i in range(8)), F.lit(0))
    return ((F.least(F.size(one), F.size(other)) >= min_similarity * F.greatest(F.size(one), F.size(other)))
            & (apart <= (1 - min_similarity) / (1 + min_similarity) * both + 1e-6)
            & (shared >= min_similarity * (both - shared)))


def signatures(lines: DataFrame) -> DataFrame:
    """``hash, bands``: each line with the bands of its MinHash signature.  A
    line that occurs often may have several equal rows."""
    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates("hash")
            yield pd.DataFrame({"hash": batch["hash"], "bands": list(line_bands(batch["line"].tolist()))})

    return lines.select(F.xxhash64("line").alias("hash"), "line").mapInPandas(signed, "hash long, bands array<long>")


def line_bands(lines: list[str]) -> np.ndarray:
    """One row of ``BANDS`` 64-bit numbers per line."""
    lines = [line.ljust(SHINGLE_CHARS, "\0") for line in lines]
    ends = np.cumsum([len(line) for line in lines], dtype=np.int64)
    lows = np.empty((len(lines), BANDS * BAND_ROWS), np.uint16)
    start = 0
    while start < len(lines):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK_CHARS, "right")))
        hashes, firsts = shingle_hashes(lines[start:stop], ends[start:stop] - before)
        for row, factor in enumerate(FACTORS):
            lows[start:stop, row] = np.minimum.reduceat(hashes * factor, firsts) & np.uint32(0xFFFF)
        start = stop
    return lows.view(np.int64)


def shingle_hashes(lines: list[str], ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all shingles of the lines in order, and where each line's begin."""
    chars = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    hashes = np.zeros(len(chars) - SHINGLE_CHARS + 1, np.uint32)
    for i in range(SHINGLE_CHARS):
        hashes = hashes * np.uint32(0x9E3779B1) + chars[i:i + len(hashes)]
    for shift, factor in ((15, 0x85EBCA6B), (13, 0xC2B2AE35)):
        hashes = (hashes ^ (hashes >> np.uint32(shift))) * np.uint32(factor)
    hashes ^= hashes >> np.uint32(16)
    inside = np.ones(len(chars), bool)
    for i in range(1, SHINGLE_CHARS):
        inside[ends - i] = False
    firsts = np.concatenate([[0], ends[:-1] - (SHINGLE_CHARS - 1) * np.arange(1, len(ends))])
    return hashes[inside[:len(hashes)]], firsts


def sketch(bands: Column) -> list[Column]:
    """The words of ``SKETCH``: four bands each, with 4 bits of every row."""
    bits = lambda b: F.call_function("shiftleft", F.get(bands, F.lit(b)).bitwiseAND(F.lit(0x000F000F000F000F)), F.lit(b % 4 * 4))
    return [reduce(Column.bitwiseOR, [bits(b) for b in range(4 * i, min(4 * i + 4, BANDS))]).alias(name) for i, name in enumerate(SKETCH)]


def shared_buckets(signed: DataFrame, min_similarity: float) -> DataFrame:
    """``bucket, a, sketch0, ...``: the lines of each bucket that may have a
    similar line in it.

    Buckets with a single line are dropped before any sketch is shuffled.
    """
    entries = (signed.select(F.posexplode("bands").alias("band", "rows"), F.col("hash").alias("a"))
               .select(F.xxhash64("band", "rows").alias("bucket"), "a").repartition("bucket"))
    several = entries.groupBy("bucket").agg(F.min("a").alias("low"), F.max("a").alias("high")).where(F.col("low") != F.col("high"))
    shared = materialize(entries.join(several.select("bucket"), "bucket").distinct(), "shared")
    rows = shared.join(signed.select(F.col("hash").alias("a"), *sketch(F.col("bands"))).distinct(), "a")
    return with_partner(rows, rows, F.lit(True), min_similarity)


def verified(pairs: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets are similar enough."""
    other = texts.select(F.col("a").alias("b"), F.col("line").alias("other"))
    return (pairs.join(texts, "a").join(other, "b")
            .where(similar_texts(F.col("line"), F.col("other"), min_similarity)).select("a", "b"))


def drop_duplicate_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents with repeated lines removed, all columns kept.

    Documents left without a word are dropped if they lost a line; a
    document that was null or empty before stays as it is.
    """
    found = duplicate_lines(docs, id_col=id_col, text_col=text_col, **options).select(
        F.col("id").alias("_id"), F.col("copy").alias("_copy"), F.col("removed").alias("_removed"))
    text = F.col(text_col)
    left = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("_removed", i)), "\n")
    return (docs.join(found, (F.col(id_col) == F.col("_id")) & (F.xxhash64(text) == F.col("_copy")), "left")
            .withColumn(text_col, F.when(F.col("_removed").isNull(), text).otherwise(left))
            .where(F.col("_removed").isNull() | F.col(text_col).rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns))
