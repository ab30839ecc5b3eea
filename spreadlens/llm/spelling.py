"""Grouping of spelling variants by pivotal grams.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  Candidates come from pivotal prefixes (Deng, Li and Feng, "A
Pivotal Prefix Based Filtering Algorithm for String Similarity Search", SIGMOD
2014).  A word's bigrams are ordered from rare to common.  Its prefix holds the
first ``PREFIX`` of them, and its pivots are the two rarest bigrams of the prefix
that do not overlap, chosen by dynamic programming.

One edit changes at most one pivot.  The other is also a bigram of the near
word, and of two near words the one whose prefix ends earlier has its pivots
in the prefix of the other.  So looking up the pivots of every word in the
prefixes of all others finds every pair.  A bigram that an edit left alone has
moved by one place at most, and only if the lengths differ.  All text on one
side of it is the same in both words, and so is half of the text on the other
side.  Lookups ask for both, which keeps words apart that merely share a
common bigram.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlens.sources.workspace import discard, materialize

#: Runs of Latin letters.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: A-Z to lower case; all other letters stay as they are.
LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
#: Bigrams in a prefix: one edit changes two at most, and of any three two do not overlap.
PREFIX = 3
MIN_CHARS = PREFIX + 2
#: Bigrams are counted in this many slots.
SLOTS = 1 << 16
#: Different words counted in a task before it passes them on.
HELD_WORDS = 500_000


def word_counts(texts: DataFrame, *, text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``word, n``: the words of at least ``min_chars`` letters in all texts, A-Z
    lowered, and how often each occurs.  Null texts have none."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(WORD.findall(text or ""))
            if len(found) > HELD_WORDS:
                yield counted(found)
                found.clear()
        yield counted(found)

    def counted(found: Counter[str]) -> pd.DataFrame:
        return pd.DataFrame([(w.translate(LOWER), n) for w, n in found.items() if len(w) >= min_chars], columns=["word", "n"])

    return (texts.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def spelling_variants(counts: DataFrame, *, word_col: str = "word", count_col: str = "n", min_count: int = 3,
                      dominance: float = 2.0) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word that occurs at
    least ``min_count`` times.

    ``form`` is the near word that occurs most often (ties: the first in
    code-point order) if it occurs at least ``dominance`` times as often as the
    word, else null.  ``root`` is where following forms ends, the word itself if
    it has none.  ``n_near`` counts all near words.  Rows that repeat a word add
    up.  Null words and words under ``MIN_CHARS`` characters, for which pivots
    may not exist, are left out.
    """
    words = materialize(
        counts.select(F.col(word_col).alias("word"), F.col(count_col).cast("long").alias("n"))
        .where(F.length("word") >= MIN_CHARS).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), "words")
    pairs = near_words(words)
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("other")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("other")))
    near = (both.join(words.toDF("other", "other_n"), "other").groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.max("other_n").alias("most"), F.min(F.struct(-F.col("other_n"), "other")).alias("best")))
    frequent = F.col("most") >= dominance * F.col("n")
    formed = materialize(words.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("most")).alias("form_n")), "forms")
    roots = followed(formed.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def near_words(words: DataFrame) -> DataFrame:
    """``a, b`` with ``a < b`` for all pairs of near words."""
    totals = gram_totals(words)

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [word_keys(w, totals) for w in batch["word"]]
            yield pd.DataFrame({"word": batch["word"], "probes": [f[0] for f in found], "entries": [f[1] for f in found]})

    keyed = materialize(words.select("word").mapInPandas(keys, "word string, probes array<long>, entries array<long>"), "grams")
    probes = keyed.select(F.explode("probes").alias("key"), F.col("word").alias("a"))
    entries = keyed.select(F.explode("entries").alias("key"), F.col("word").alias("b"))
    return (probes.join(entries, "key").where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def slot_of(gram: str) -> int:
    return crc32(gram.encode("utf-8", "surrogatepass")) % SLOTS


def gram_totals(words: DataFrame) -> np.ndarray:
    """How many bigrams of all words fall into each of ``SLOTS`` slots, a table
    of the same size for any number of words and any script."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            grams = Counter(w[i:i + 2] for w in batch["word"] for i in range(len(w) - 1))
            np.add.at(totals, [slot_of(g) for g in grams], list(grams.values()))
        used = totals.nonzero()[0]
        yield pd.DataFrame({"slot": used, "n": totals[used]})

    totals = np.zeros(SLOTS, dtype=np.int64)
    for slot, n in words.select("word").mapInPandas(count, "slot int, n long").groupBy("slot").agg(F.sum("n")).collect():
        totals[slot] = n
    return totals


def word_keys(word: str, totals: np.ndarray) -> tuple[list[int], list[int]]:
    """The keys that a word looks up, from its pivots, and those under which
    others find it, from its prefix."""
    grams = sorted((int(totals[slot_of(word[i:i + 2])]), word[i:i + 2], i) for i in range(len(word) - 1))
    # Repeats of the last bigram belong to the prefix too.
    prefix = [g for g in grams if g[:2] <= grams[PREFIX - 1][:2]]
    probes = {key for at in pivots([(total, at) for total, _, at in prefix]) for longer in (-1, 0, 1) for key in side_keys(word, at, longer)}
    return sorted(probes), sorted({key for *_, at in prefix for key in side_keys(word, at, 0)})


def pivots(prefix: list[tuple[int, int]]) -> tuple[int, ...]:
    """Places of the two bigrams that do not overlap and are rarest together.

    ``best[i][k]`` is the cheapest choice of ``k`` bigrams among the first ``i``
    by place; the next one is left out, or follows a choice that ends before it.
    """
    prefix = sorted(prefix, key=lambda g: g[1])
    none = (float("inf"), ())
    best = [[(0, ()), none, none]]
    for i, (total, at) in enumerate(prefix):
        apart = next((j for j in range(i, 0, -1) if prefix[j - 1][1] <= at - 2), 0)
        taken = [none] + [(cost + total, (*places, at)) for cost, places in best[apart][:2]]
        best.append([min(left_out, with_it) for left_out, with_it in zip(best[i], taken)])
    return best[-1][2][1]


def side_keys(word: str, at: int, longer: int) -> Iterator[int]:
    """Keys of the bigram at ``at`` for a near word that is ``longer`` by -1, 0 or 1.

    The edit lies on one side of the bigram, and the other side is the same in
    both words.  The edited side is cut in two by its length in the near
    word, and one of the parts is the same as well.
    """
    for side, same, edited in ((0, word[:at + 2], word[at + 2:]), (1, word[at:], word[:at])):
        length = len(edited) + longer
        half = length // 2
        if length >= 0:
            yield _key(side, 0, len(word) + longer, same, edited[:half])
        if length - half <= len(edited) and length >= 0:
            yield _key(side, 1, len(word) + longer, same, edited[len(edited) - (length - half):])


def _key(*parts: int | str) -> int:
    return xxhash.xxh64_intdigest("\0".join(map(str, parts)).encode("utf-8", "surrogatepass")) - (1 << 63)


def followed(links: DataFrame) -> DataFrame:
    """``word, root`` with every ``root`` replaced by the end of its chain.

    Each round doubles the distance that a link spans, so the number of rounds is
    logarithmic in the longest chain.  Forms grow in frequency along a chain, so
    there are no circles.
    """
    links = materialize(links, "roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        discard(links)
        if longer.where("moved").isEmpty():
            return longer.select("word", "root")
        links = longer.select("word", "root")
        links.scratch = longer.scratch
