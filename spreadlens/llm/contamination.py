"""Benchmark passages inside training documents, exact or lightly edited.

For each benchmark item, the windows of its size in every document are
compared with it.  Only windows that share a five-word shingle with an item
of that size can be similar, so one scan marks shingles that may belong to
the benchmark, and windows start where a shared shingle puts the start of the
item.  Each window gets a 64-bit SimHash of its shingles.  Multi-index
hashing with ``BLOCKS`` blocks finds every item whose fingerprint lies within
``MAX_BITS`` bits: the items list all values near their own blocks, and a
window looks up its blocks as they are.  Candidates are verified by the exact
Jaccard similarity of the shingles, each weighted by how often it occurs.

At similarity 0.8 fingerprints differ in 10 bits on average, with a standard
deviation of 3, so ``MAX_BITS`` = 19 passes practically all pairs that the
exact check would accept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlens.llm.bitmap import hash_filter, may_hold
from spreadlens.llm.simhash import segment_balls, segment_values
from spreadlens.llm.text import let
from spreadlens.sources.workspace import materialize

SHINGLE_WORDS = 5
MAX_BITS = 19
BLOCKS = 5
#: Bits counted at once: one 16-bit counter in each quarter of a 64-bit integer.
LANES = 0x0001000100010001


def shingle_hashes(text: Column) -> Column:
    """Hashes of the text's five-word shingles in order.  Words are runs of
    letters and digits in lower case; shorter and null texts have none."""
    tokens = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    hashed = F.transform(tokens, lambda w: F.xxhash64(w))
    return let(hashed, lambda h: F.transform(
        F.slice(h, F.lit(1), F.greatest(F.size(h) - (SHINGLE_WORDS - 1), F.lit(0))),
        lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, SHINGLE_WORDS)])))


def simhash(hashes: Column) -> Column:
    """Bitwise majority of an array of 64-bit hashes, repeats included (65,535 at most)."""
    return let(hashes, lambda h: reduce(Column.bitwiseOR, [_majority(h, shift) for shift in range(16)]))


def _majority(hashes: Column, shift: int) -> Column:
    """The bits ``shift``, ``shift + 16`` and so on of the SimHash, counted together."""
    counts = F.aggregate(hashes, F.lit(0).cast("long"),
                         lambda total, x: total + F.shiftrightunsigned(x, shift).bitwiseAND(F.lit(LANES)))
    lane = lambda total, k: F.shiftrightunsigned(total, 16 * k).bitwiseAND(F.lit(0xFFFF))
    return let(counts, lambda total: reduce(Column.bitwiseOR, [
        F.when(2 * lane(total, k) > F.size(hashes), F.shiftleft(F.lit(1).cast("long"), 16 * k + shift))
        .otherwise(F.lit(0).cast("long")) for k in range(4)]))


def occurrences(hashes: Column) -> Column:
    """The array as a set in which the n-th occurrence of a hash is an element
    of its own, so that set sizes weigh shingles by how often they occur."""
    return let(F.sort_array(hashes), lambda s: F.transform(
        s, lambda x, i: F.xxhash64(x, i - F.array_position(s, x).cast("int"))))


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                          item_col: str = "item_id", item_text_col: str = "text",
                          min_similarity: float = 0.8) -> DataFrame:
    """``<id_col>, <item_col>, similarity, first_word, n_words``: the most
    similar passage of each document for each benchmark item that it holds.

    Documents without a match do not appear.  Items and texts under five
    words have no shingle and match nothing.  Rows that repeat an id count as
    one document if their texts are equal, else each is searched.
    """
    items = materialize(
        benchmark.select(F.col(item_col).alias("item"), shingle_hashes(F.col(item_text_col)).alias("shingles"))
        .where(F.size("shingles") > 0).withColumn("size", F.size("shingles")), "items")
    known = materialize(items.select("size", F.posexplode("shingles").alias("offset", "hash")).distinct(), "shingles")

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("copy"), F.col(text_col).alias("text"))
    windows = materialize(item_sized_windows(texts, known), "windows")
    matches = similar_items(windows.groupBy("size", "window").agg(F.first("shingles").alias("shingles")),
                            items, min_similarity)
    best = F.max_by(F.struct("similarity", "start", "size"), F.struct("similarity", -F.col("start")))
    return (windows.select("id", "start", "size", "window").join(matches, ["size", "window"])
            .groupBy("id", "item").agg(best.alias("best"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.similarity",
                    F.col("best.start").alias("first_word"), (F.col("best.size") + SHINGLE_WORDS - 1).alias("n_words")))


def item_sized_windows(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``id, start, size, shingles, window``: windows of the texts placed by
    the shingles they share with items; ``window`` is a hash of the content.

    Two scans, so that no whole text is shuffled but those with a window."""
    shared = (texts.select("id", "copy", F.posexplode(shingle_hashes(F.col("text"))).alias("at", "hash"))
              .where(may_hold(hash_filter(known.select("hash")), F.col("hash"))).join(known, "hash"))
    places = materialize(shared.select("id", "copy", "size", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"))
                         .distinct(), "places")
    row = F.xxhash64("id", "copy")
    holders = (texts.where(may_hold(hash_filter(places.select(row.alias("row")).distinct()), row))
               .dropDuplicates(["id", "copy"]).select("id", "copy", shingle_hashes(F.col("text")).alias("all")))
    start = F.least("start", F.greatest(F.size("all") - F.col("size"), F.lit(0)))
    return (places.join(holders, ["id", "copy"]).withColumn("start", start)
            .select("id", "start", "size", F.slice("all", F.col("start") + 1, F.col("size")).alias("shingles"))
            .withColumn("window", F.xxhash64("shingles")))


def similar_items(windows: DataFrame, items: DataFrame, min_similarity: float) -> DataFrame:
    """``size, window, item, similarity`` for windows and items of one size."""
    hashed = lambda df: df.withColumn("fp", simhash(F.col("shingles")))
    table = hashed(items).select("item", "size", F.col("fp").alias("item_fp"), occurrences(F.col("shingles")).alias("wanted"),
                                 F.inline(segment_balls("fp", BLOCKS, MAX_BITS // BLOCKS)))
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= MAX_BITS
    shared = F.size(F.array_intersect("found", "wanted"))
    return (hashed(windows).select("window", "size", "fp", occurrences(F.col("shingles")).alias("found"),
                                   F.inline(segment_values("fp", BLOCKS)))
            .join(table, ["size", "segment", "value"]).where(near)
            .select("size", "window", "item",
                    (shared / (F.size("found") + F.size("wanted") - shared)).alias("similarity"))
            .where(F.col("similarity") >= min_similarity).distinct())


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents without a benchmark passage, with all their columns."""
    found = contaminated_passages(docs, benchmark, id_col=id_col, **options).select(F.col(id_col).alias("_id")).distinct()
    return docs.join(found, F.col(id_col) == F.col("_id"), "left_anti")
