"""Quality classifier for graded texts: ordinal cumulative-link regression.

A text's score is the sum of the weights of its features, and the chance that
its grade is above ``k`` is the logistic function of the score less threshold
``k``.  All steps between grades share the weights, and the thresholds are in
order, so the chances fall from grade to grade.  Features are the different
words of a text in lower case, their first letters, and the shapes of its
words (capitals, digits, punctuation), each hashed to one of ``SLOTS``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlens.llm.text import GAP

SLOTS = 1 << 18
STEM = 5
ROUNDS = 150
RATE = 0.5
#: Keeps the weights of rare features small, whose slopes are far below this.
DAMPING = 0.1


class GradeModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Chance of a grade above each threshold, one column per threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -500, 500)))


def features(text: Column) -> Column:
    """The slots of a text's features, each once."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"))
    shapes = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, r"\p{Lu}+", "A"), r"[\p{L}&&[^A]]+", "a"), r"\p{N}+", "0")
    slot = lambda kind: lambda word: F.pmod(F.hash(word, F.lit(kind)), F.lit(SLOTS))
    return F.array_distinct(F.concat(
        F.transform(words, slot(0)), F.transform(F.array_distinct(F.transform(words, lambda w: F.substring(w, 1, STEM))), slot(1)),
        F.transform(F.array_distinct(F.split(shapes, GAP)), slot(2))))


def draw_rated(ratings: DataFrame, *, id_col: str = "doc_id", max_rows: int = 10_000) -> DataFrame:
    """At most ``max_rows`` rows of a table of ratings, drawn by a hash of the id.

    Join texts to these rather than to all ratings: the draw reads no text, and
    its bound lets every task have a copy.
    """
    return F.broadcast(ratings.where(F.col("grade").isNotNull()).orderBy(F.xxhash64(id_col), id_col, "grade").limit(max_rows))


def fit_grades(rated: DataFrame, grades: int, *, max_rows: int = 10_000, penalty: float = 1e-6) -> GradeModel:
    """Fit on a table of ``text`` and ``grade`` (0 to ``grades - 1``).

    At most ``max_rows`` rated texts are used, drawn by a hash of the text, so
    that the same table gives the same model; only their features reach the
    driver.  Rows without a text or grade are left out.  Without any rated
    text all weights are 0.
    """
    sample = (rated.where(F.col("grade").isNotNull() & F.col("text").isNotNull())
              .select(F.xxhash64("text").alias("order"), F.col("grade").cast("int").alias("grade"), features(F.col("text")).alias("slots"))
              .orderBy("order", "grade").limit(max_rows).toArrow())
    slots = sample["slots"].combine_chunks()
    return fit(slots.flatten().to_numpy(), np.diff(slots.offsets.to_numpy()), sample["grade"].to_numpy(), grades, penalty)


def fit(slots: np.ndarray, sizes: np.ndarray, grade: np.ndarray, grades: int, penalty: float) -> GradeModel:
    """Maximum likelihood by gradient steps scaled for each weight (Adam)."""
    row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    share = np.bincount(grade, minlength=grades)[::-1].cumsum()[::-1][1:]
    start = np.log((len(grade) - share + 1) / (share + 1))
    values = np.concatenate([np.zeros(SLOTS), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    ends = lambda thresholds: np.concatenate([[-np.inf], thresholds, [np.inf]])
    chance = lambda x: 1 / (1 + np.exp(-np.clip(x, -500, 500)))
    for step in range(1, ROUNDS + 1 if len(grade) else 1):
        weights, gaps = values[:SLOTS], np.exp(values[SLOTS + 1:])
        thresholds = values[SLOTS] + np.concatenate([[0.0], gaps.cumsum()])
        score = np.bincount(row, weights[slots], minlength=len(sizes))
        high, low = (chance(ends(thresholds)[grade + i] - score) for i in (1, 0))
        inside = np.maximum(high - low, 1e-12)
        by_high, by_low = high * (1 - high) / inside, low * (1 - low) / inside
        by_threshold = (np.bincount(grade, by_low, minlength=grades)[1:] - np.bincount(grade, by_high, minlength=grades)[:-1])
        slope = np.concatenate([np.bincount(slots, (by_high - by_low)[row], minlength=SLOTS), [by_threshold.sum()],
                                by_threshold[::-1].cumsum()[::-1][1:] * gaps]) / len(grade)
        slope[:SLOTS] += penalty * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope ** 2
        values = values - RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + DAMPING)
    return GradeModel(values[:SLOTS].astype(np.float32), values[SLOTS] + np.concatenate([[0.0], np.exp(values[SLOTS + 1:]).cumsum()]))


def grade_documents(docs: DataFrame, model: GradeModel, *, id_col: str = "doc_id", text_col: str = "text",
                    min_tail: float = 0.5) -> DataFrame:
    """``<id_col>, expected_grade, tail_probability, kept`` for every document.

    ``tail_probability`` is the chance of the highest grade, and documents
    with at least ``min_tail`` are kept.  Null texts count as empty.
    """
    @F.arrow_udf("struct<expected_grade double, tail_probability double>")
    def grade(slots: pa.Array) -> pa.Array:
        row = np.repeat(np.arange(len(slots)), np.diff(slots.offsets.to_numpy()))
        above = model.above(np.bincount(row, model.weights[slots.flatten().to_numpy()], minlength=len(slots)))
        return pa.StructArray.from_arrays([above.sum(axis=1), above[:, -1]], ["expected_grade", "tail_probability"])

    return (docs.select(F.col(id_col).alias("id"), grade(features(F.col(text_col))).alias("found"))
            .select(F.col("id").alias(id_col), "found.*").withColumn("kept", F.col("tail_probability") >= min_tail))
