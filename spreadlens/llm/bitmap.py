"""A fixed-size membership filter for 64-bit hashes.

A scan that looks for a small set of hashes in every text can drop almost
all rows before any shuffle by testing them against this filter (a Bloom
filter with two probes).  It always takes 1 MB however many hashes it
holds, so it can travel with every task; with more hashes it lets more
foreign rows through, never fewer right ones.  An exact join must follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 23
WORD_BITS = 6
SLOTS = (1 << SLOT_BITS) - 1


def _slots(value: Column) -> list[Column]:
    return [F.shiftrightunsigned(value, i * SLOT_BITS).bitwiseAND(F.lit(SLOTS)) for i in range(2)]


def hash_filter(hashes: DataFrame) -> Column:
    """The filter over a one-column table of 64-bit hashes, as a scalar column."""
    name = hashes.columns[0]
    slot = F.col("slot")
    words = (hashes.select(F.explode(F.array(*_slots(F.col(name)))).alias("slot"))
             .groupBy(F.shiftrightunsigned("slot", WORD_BITS).alias("word"))
             .agg(F.bit_or(_bit(slot)).alias("bits")))
    all_words = hashes.sparkSession.range(1 << (SLOT_BITS - WORD_BITS)).withColumnRenamed("id", "word")
    return (all_words.join(words, "word", "left")
            .agg(F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("all"))
            .select(F.col("all.bits").alias("bits")).scalar())


def _bit(slot: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit((1 << WORD_BITS) - 1)).cast("int"))


def may_hold(bits: Column, value: Column) -> Column:
    """False only if ``value`` is certainly not in the filter."""
    found = [F.get(bits, F.shiftrightunsigned(s, WORD_BITS).cast("int")).bitwiseAND(_bit(s)) != 0
             for s in _slots(value)]
    return found[0] & found[1]
