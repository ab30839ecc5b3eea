"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its
word shingles.  Two fingerprints at most ``max_bits`` apart are linked, and
documents connected through links form a group.

Candidates come from multi-index hashing (Norouzi, Punjani and Fleet, "Fast
Exact Search in Hamming Space with Multi-Index Hashing", TPAMI 2014).  The
fingerprint is cut into segments; two fingerprints within the distance agree
on some segment up to ``max_bits // segments`` bits.  Each fingerprint looks
up every value in that small Hamming ball of its own segments in a table of
all segment values, and the whole distance of each match is verified.

Equal fingerprints are one node however many documents carry them.  A bucket
of near copies is first linked to its smallest member only; the second pass
compares just the members that this left in different components, so a large
group yields neither all of its pairs nor a lost link.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlens.operators.components import component_labels
from spreadlens.sources.workspace import materialize

SEED = 42
BITS = 64
#: Bytes with A-Z lowered and all others kept.
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def simhash(text: str | None, words: int = 3) -> int:
    """Fingerprint of ``text`` as a signed 64-bit integer.

    Words are separated by ASCII white space and A-Z is lowered.  A text
    with fewer than ``words`` words is one shingle; one without any word, or
    null, has fingerprint 0.  A bit is 1 if it is set in over half the hashes.
    """
    tokens = (text or "").encode().translate(ASCII_LOWER).split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(min(words, len(tokens)))))
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype=">u8")
    set_bits = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(text: Column, words: int = 3) -> Column:
    """:func:`simhash` of a text column, as a bigint."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return of(text)


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 3, max_bits: int = 3, segments: int = 2) -> DataFrame:
    """``<id_col>, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is a bigint; ``component_id`` is the smallest id
    reachable through links, the row's own included.  Null and empty texts
    have fingerprint 0 and link like any other.  Repeated rows come back as
    often as they went in; other columns are not read.
    """
    rows = materialize(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), words).alias("fp")),
                       "fingerprints")
    nodes = rows.groupBy("fp").agg(F.min("id").alias("first_id"))
    labels = component_labels(linked_fingerprints(nodes.select("fp"), max_bits, segments), "a", "b")
    members = (nodes.join(labels.withColumnRenamed("node", "fp"), "fp", "left")
               .select("fp", "first_id", F.coalesce("component", "fp").alias("component")))
    first = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = members.join(first, "component").select("fp", "component_id")
    return rows.join(groups, "fp").select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")


def linked_fingerprints(nodes: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """Edges ``a, b`` that connect all fingerprints connected by steps of at most
    ``max_bits``, from a table of distinct ``fp``.

    Each fingerprint has one edge to the smallest of its group, and groups with
    linked members have one between them."""
    table = nodes.select("fp", F.inline(segment_values("fp", segments)))
    probes = nodes.select("fp", F.inline(segment_balls("fp", segments, max_bits // segments)))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits

    smallest = table.groupBy("segment", "value").agg(F.min("fp").alias("b"))
    stars = materialize(probes.withColumnRenamed("fp", "a").join(smallest, ["segment", "value"])
                        .where(near & (F.col("a") != F.col("b"))).select("a", "b").distinct(), "links")
    labels = component_labels(stars, "a", "b").withColumnRenamed("node", "fp")
    placed = materialize(nodes.join(labels, "fp", "left").select("fp", F.coalesce("component", "fp").alias("group")), "groups")

    def entries(values: Column, name: str) -> DataFrame:
        return placed.select(F.col("fp").alias(name), F.col("group").alias(f"{name}_group"), F.inline(values))

    across = (entries(segment_balls("fp", segments, max_bits // segments), "a")
              .join(entries(segment_values("fp", segments), "b"), ["segment", "value"])
              .where(near & (F.col("a_group") < F.col("b_group")))
              .select(F.col("a_group").alias("a"), F.col("b_group").alias("b")).distinct())
    return labels.where(F.col("fp") != F.col("component")).toDF("a", "b").unionByName(across)


def segment_values(fp: str, segments: int) -> Column:
    """The fingerprint's segments as an array of ``segment, value``."""
    return F.array(*[F.struct(F.lit(i).alias("segment"), value.alias("value"))
                     for i, (value, _) in enumerate(_segments(fp, segments))])


def segment_balls(fp: str, segments: int, radius: int) -> Column:
    """Every value within ``radius`` bits of each segment, as ``segment, value``."""
    balls = []
    for i, (value, width) in enumerate(_segments(fp, segments)):
        masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(width), n)]
        balls.append(F.transform(F.array(*[F.lit(m).cast("long") for m in masks]), _flip(i, value)))
    return F.concat(*balls)


def _flip(segment: int, value: Column) -> Callable[[Column], Column]:
    return lambda mask: F.struct(F.lit(segment).alias("segment"), value.bitwiseXOR(mask).alias("value"))


def _segments(fp: str, segments: int) -> list[tuple[Column, int]]:
    """Value and width of each of the nearly equal segments, lowest bits first."""
    cuts = [BITS * i // segments for i in range(segments + 1)]
    return [(F.shiftrightunsigned(fp, low).bitwiseAND(F.lit((1 << (high - low)) - 1)), high - low)
            for low, high in zip(cuts, cuts[1:])]
