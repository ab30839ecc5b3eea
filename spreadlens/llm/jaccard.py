"""Similarity join of documents on the Jaccard similarity of their word shingles.

Candidates come from partitioning the universe of shingles (Deng, Li, Wen and
Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins",
VLDB 2015).  Sets fall into size bands so that similar ones are in the same band
or in neighbouring ones; each set uses the scheme of its own band and of the
next.  A scheme hashes shingles into segments, of which there are more than the
shingles in which two similar sets of its sizes can differ (``allowed``).  By the
pigeonhole principle, some segment is the same in both.

Segments are looked up by their content.  Some contents are common: an empty
segment, or one filled by a passage that many documents share.  A scheme has a few
spare segments, so a set can do without the lookups that cost most.  A set with
more common segments than spares makes up for them with one-deletion
neighbourhoods: it also looks for segments that differ by one shingle, each of
which counts for two.  It takes those with the most shingles, as they bring the
fewest false candidates.  Only sets with hardly any other segment still look up the
common ones.  Sizes and sketches rule out most false candidates where they are found,
and the others are verified by their exact similarity.

Equal sets are one node however many documents have them.  All members of a
lookup are first checked against its smallest member only.  What remains to be
compared are members that this left in different groups, so a large group of near
copies yields neither all of its pairs nor a lost link.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlens.llm.bitmap import hash_filter, may_hold
from spreadlens.operators.components import component_labels
from spreadlens.sources.workspace import discard, materialize

#: A segment's content is common if sets of more groups than this share it.
COMMON_GROUPS = 64
#: Sets that a task remembers, to pass on the segments of equal ones only once.
HELD = 500_000
#: A-Z to lower case and all white space to spaces.
NORMAL_BYTES = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: A random value for each byte.
BYTE_VALUES = np.random.default_rng(0).integers(1, 1 << 64, 256, dtype=np.uint64)
#: Texts are hashed in blocks of about this many bytes.
BLOCK = 1 << 20
#: Columns with the 64-bit words of a set's sketch.
SKETCH = [f"sketch{i}" for i in range(8)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit number over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=None)
def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd number and of its inverse modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    raised = lambda x: np.cumprod(np.array([1] + [x] * (length - 1), dtype=np.uint64), dtype=np.uint64)
    return raised(base), raised(pow(base, -1, 1 << 64))


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word, in order.  A word's hash is the sum of its
    bytes' values, each times a power that tells its place; sums up to every place
    of the text give those of all words at once."""
    found = []
    start = 0
    while start < len(text):
        end = text.find(b" ", start + BLOCK)
        block = np.frombuffer(text[start:end if end >= 0 else len(text)], dtype=np.uint8)
        start += len(block) + 1
        edges = np.flatnonzero(np.diff(np.concatenate([[False], block != ord(" "), [False]])))
        up, down = powers(1 << max(len(block), 4096).bit_length())
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(BYTE_VALUES[block] * up[:len(block)])])
        found.append(mixed((sums[edges[1::2]] - sums[edges[::2]]) * down[edges[::2]]))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the text's different shingles of ``words`` words.
    A text with fewer words is one shingle; one without any has none."""
    found = word_hashes((text or "").encode("utf-8", "surrogatepass").translate(NORMAL_BYTES))
    width = min(words, len(found))
    if not width:
        return found
    total = np.full(len(found) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total = mixed(total + found[i:len(found) - width + 1 + i])
    total.sort()
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def node_of(shingles: np.ndarray) -> int:
    """One 64-bit hash for the whole set."""
    return xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63)


def sketch_of(shingles: np.ndarray) -> np.ndarray:
    """512 bits, of which each shingle flips one."""
    flips = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % (64 * len(SKETCH)), minlength=64 * len(SKETCH))
    return np.packbits(flips & 1).view(np.int64)


@lru_cache(maxsize=16)
def bands(percent: int) -> list[int]:
    """First size of each band: a set can only be similar to sets of its own and the next band."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(100 * starts[-1] // percent + 1)
    return starts


def scheme_of(band: int, percent: int) -> tuple[int, int]:
    """``allowed`` and ``spare`` of the scheme for sets up to the end of a band:
    it has ``allowed + 1 + spare`` segments."""
    largest = bands(percent)[band + 1] - 1
    allowed = 2 * largest * (100 - percent) // (100 + percent)
    return allowed, 1 + allowed // 8


def schemes(size: int, percent: int) -> list[int]:
    """Both bands whose schemes a set of this size uses, without those in which
    only equal sets are similar."""
    own = bisect_right(bands(percent), size) - 1
    return [band for band in (own, own + 1) if size and scheme_of(band, percent)[0]]


def segments(shingles: np.ndarray, band: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Each shingle's segment, and the sum of the shingles in each segment."""
    count = sum(scheme_of(band, percent)) + 1
    places = (shingles % np.uint64(count)).astype(np.int64)
    sums = np.zeros(count, dtype=np.uint64)
    np.add.at(sums, places, shingles)
    return places, sums


def keys_of(sums: np.ndarray, places: np.ndarray, band: int) -> np.ndarray:
    """Lookup keys of segments with these contents, as signed integers."""
    return mixed(mixed(places.astype(np.uint64) + np.uint64(band << 32)) + sums).view(np.int64)


def similar_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
                      min_percent: int = 90) -> DataFrame:
    """``<id_col>, n_shingles, component_id`` for every row of ``docs``.

    Two documents are linked if their shingle sets share at least
    ``min_percent`` percent of all shingles in either.  ``component_id`` is the
    smallest id reachable through links, the row's own included.  Null and empty
    texts have no shingles and no links.  Repeated rows come back as often as
    they went in; other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            rows = []
            for i, text in zip(batch["id"], batch["text"]):
                found = shingle_set(text, words)
                node = node_of(found)
                used = [] if node in seen else schemes(len(found), min_percent)
                sums = [segments(found, band, min_percent)[1] for band in used]
                keys = [keys_of(s, np.arange(len(s)), band) for s, band in zip(sums, used)]
                rows.append((i, node, len(found), *sketch_of(found), used, keys))
                seen.add(node)
            if len(seen) > HELD:
                seen.clear()
            yield pd.DataFrame(rows, columns=["id", "node", "size", *SKETCH, "bands", "keys"])

    id_type = texts.schema["id"].dataType.simpleString()
    rows = materialize(texts.mapInPandas(keyed, f"id {id_type}, node long, size long, {', '.join(f'{c} long' for c in SKETCH)}, "
                                               "bands array<int>, keys array<array<long>>"), "sets")
    entries = (rows.select("node", F.explode(F.arrays_zip("bands", "keys")).alias("s"))
               .select("node", F.col("s.bands").alias("band"), F.explode("s.keys").alias("key")))
    members = materialize(rows.where("size > 0").groupBy("node").agg(
        F.min("id").alias("first_id"), *[F.any_value(c).alias(c) for c in ("size", *SKETCH)]), "nodes")
    sets_of = lambda wanted: shingles_of(texts, wanted.join(members.select("node", "first_id"), "node"), words)
    labels = component_labels(linked_sets(entries, members, sets_of, min_percent), "a", "b")
    grouped = members.select("node", "first_id").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (rows.join(grouped.join(first, "component").select("node", "component_id"), "node", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def linked_sets(entries: DataFrame, nodes: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Edges ``a, b`` that connect all sets connected by similar ones.

    Each set has one edge to the smallest of its group, and groups with similar
    members have one between them.  ``nodes`` has the size and sketch of each set, and ``sets_of`` makes the
    shingles of some of them."""
    profiles = nodes.select("node", "size", *SKETCH)
    shared = entries.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("last")).where(F.col("b") != F.col("last"))
    held = materialize(entries.join(shared.select("key", "b"), "key").distinct(), "segments")
    pairs = held.where(F.col("node") != F.col("b")).select(F.col("node").alias("a"), "b").distinct()
    likely = pairs.join(side(profiles, "a"), "a").join(side(profiles, "b"), "b").where(may_be_similar(percent)).select("a", "b")
    stars = materialize(verified(likely, sets_of, percent), "links")

    groups = component_labels(stars, "a", "b")
    placed = held.drop("b").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    several = placed.groupBy("key").agg(F.count_distinct("group").alias("groups")).where(F.col("groups") > 1)
    open_keys = materialize(placed.join(several, "key").select("key", "band", "node", "group", (F.col("groups") > COMMON_GROUPS).alias("common")), "open")
    discard(held)

    lookups = open_keys.where(~F.col("common")).groupBy("node", "group").agg(F.collect_list(F.struct("key")).alias("lookups"))
    candidates = across(lookups, profiles, may_be_similar(percent))
    crowded = materialize(open_keys.where("common").groupBy("node", "group", "band").agg(F.collect_set("key").alias("common")), "common")
    if not crowded.isEmpty():
        found = materialize(neighbourhoods(crowded, sets_of, percent), "neighbourhoods")
        candidates = candidates.unionByName(across(found, profiles, may_be_similar(percent) & (F.col("a_looks") | F.col("b_looks"))))
    links = verified(candidates.distinct(), sets_of, percent)
    return groups.where(F.col("node") != F.col("component")).toDF("a", "b").unionByName(
        links.select(F.col("a_group").alias("a"), F.col("b_group").alias("b")).distinct())


def side(table: DataFrame, name: str, *keep: str) -> DataFrame:
    """The table with ``node`` called ``name`` and its other columns prefixed by it."""
    return table.select(*keep, F.col("node").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in table.columns if c not in ("node", *keep)])


def may_be_similar(percent: int) -> Column:
    """False only if the sizes or sketches of ``a`` and ``b`` rule a similar pair
    out: every bit that differs stands for a shingle that only one set has."""
    a, b = F.col("a_size"), F.col("b_size")
    apart = sum((F.bit_count(F.col(f"a_{c}").bitwiseXOR(F.col(f"b_{c}"))) for c in SKETCH), F.lit(0))
    return ((100 * F.least(a, b) >= percent * F.greatest(a, b)) & ((100 + percent) * apart <= (100 - percent) * (a + b)))


def across(entries: DataFrame, profiles: DataFrame, cond: Column) -> DataFrame:
    """``a, b, a_group, b_group``: sets of different groups that share a key.
    ``entries`` has the ``lookups`` of a set in one row, so that its profile is
    fetched once and not for every key."""
    full = entries.join(profiles, "node").select("node", "group", *profiles.columns[1:], F.inline("lookups"))
    return (side(full, "a", "key").join(side(full, "b", "key"), "key")
            .where((F.col("a_group") < F.col("b_group")) & cond).select("a", "b", "a_group", "b_group"))


def neighbourhoods(crowded: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """``node, group, lookups`` of sets with more common segments than spares;
    a lookup is a ``key`` and whether the set ``looks`` it up.

    Each can be found by all its segments, whole or less one shingle, and
    looks up those it needs: with ``n`` segments that are not common, as many
    one-deletion neighbourhoods as it takes to count more than ``allowed``.
    """
    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for node, group, band, common, shingles in zip(*[batch[c] for c in ("node", "group", "band", "common", "shingles")]):
                allowed, spare = scheme_of(band, percent)
                shingles = np.asarray(shingles, dtype=np.int64).view(np.uint64)
                places, sums = segments(shingles, band, percent)
                whole = keys_of(sums, np.arange(len(sums)), band)
                is_common = np.isin(whole, common)
                if is_common.sum() <= spare:
                    continue
                others = np.flatnonzero(~is_common)
                needed = allowed + 1 - len(others)
                largest = others[np.argsort(-np.bincount(places, minlength=len(sums))[others], kind="stable")]
                looks = np.isin(np.arange(len(sums)), largest[:needed])
                if needed > len(others):
                    looks[:] = True
                less_one = keys_of(sums[places] - shingles, places, band)
                found.append((node, group, np.concatenate([whole, less_one]), np.concatenate([looks, looks[places]])))
            yield pd.DataFrame(found, columns=["node", "group", "key", "looks"])

    rows = crowded.join(sets_of(crowded.select("node").distinct()), "node")
    return (rows.mapInPandas(keyed, "node long, group long, key array<long>, looks array<boolean>")
            .select("node", "group", F.arrays_zip("key", "looks").alias("lookups")))


def shingles_of(texts: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``node, shingles`` of the given sets, made again from the text of their
    ``first_id``.  A filter of fixed size passes over nearly all other texts."""
    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(text, words) for text in batch["text"]]
            yield pd.DataFrame({"node": [node_of(f) for f in found], "shingles": [f.view(np.int64) for f in found]})

    nodes = materialize(nodes, "wanted")
    made = (texts.where(may_hold(hash_filter(nodes.select(F.xxhash64("first_id").alias("id"))), F.xxhash64("id"))).select("text")
            .mapInPandas(keyed, "node long, shingles array<long>"))
    return (made.join(nodes, "node", "left_semi")
            .groupBy("node").agg(F.first("shingles").alias("shingles")))


def verified(pairs: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough, with all their columns."""
    pairs = materialize(pairs, "candidates")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = materialize(sets_of(nodes), "shingles")
    both = F.size(F.array_intersect("a_shingles", "b_shingles"))
    either = F.size("a_shingles") + F.size("b_shingles") - both
    return pairs.join(side(sets, "a"), "a").join(side(sets, "b"), "b").where(100 * both >= percent * either).select(*pairs.columns)
