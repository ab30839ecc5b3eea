"""Quality rules: length and repetition within a document, and lines that
many documents of the same host share.

A line found in more than ``max_documents`` different texts of one host is
boilerplate there (menus, notices, licences) and is removed from all of them
but one: the one with the smallest id among those that pass the rules on
length and repetition.  The line is lost only if that one is rejected for
its other common lines.  A
document left with less than ``min_kept_share`` of its characters has no
content of its own and is rejected.  Exact copies of a text count as one, so
a document is not rejected for having been copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlens.llm.text import WHITE_SPACE, let, normal_line, words
from spreadlens.sources.workspace import materialize

SYMBOLS = "#*$%&|<>"


def text_statistics(text: Column) -> dict[str, Column]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text.

    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` counts words inside three-word windows that occur at
    least twice in the text, first occurrences included.  Null counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    solid = F.translate(text, WHITE_SPACE, "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, WHITE_SPACE, "") != "")
    return {
        "n_words": F.size(words(text)).cast("long"),
        "word_chars": F.length(solid).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": let(words(text), _repeated_words).cast("long"),
    }


def _repeated_words(w: Column) -> Column:
    """Words covered by three-word windows that occur twice or more.

    Windows are sorted by hash and position, which puts equal ones side by
    side; the positions found are sorted again, and each
    covers three words less what the one before already covered.
    """
    hashes = F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
                         lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

    def covered(h: Column) -> Column:
        keyed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.cast("long").alias("at"))))

        def found(k: Column) -> Column:
            same = lambda x, i: F.coalesce(x["hash"] == F.get(k, i)["hash"], F.lit(False))
            repeated = F.filter(k, lambda x, i: same(x, i + 1) | ((i > 0) & same(x, F.greatest(i - 1, F.lit(0)))))
            return F.sort_array(F.transform(repeated, lambda x: x["at"]))

        def total(p: Column) -> Column:
            gains = F.transform(p, lambda x, i: F.when(i == 0, F.lit(3).cast("long")).otherwise(
                F.least(F.lit(3).cast("long"), x - F.get(p, F.greatest(i - 1, F.lit(0))))))
            return F.aggregate(gains, F.lit(0).cast("long"), lambda a, x: a + x)

        return let(let(keyed, found), total)

    return let(hashes, covered)


def judge_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    min_words: int = 50, max_repeat_percent: int = 50,
                    max_documents: int = 20, min_kept_share: float = 0.3) -> DataFrame:
    """One row per document: its statistics, ``base_failed``, ``kept`` and
    ``common_lines``, the hashes of its lines to remove (null if none).

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeat_percent`` percent of repeated words; null and empty texts
    fail.  Documents without a host are counted as one host.  Rows repeating
    an id are judged one by one, but share the lines to remove.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"))
    stats = materialize(rows.select("id", *[c.alias(n) for n, c in text_statistics(F.col("text")).items()]), "statistics")
    base_failed = ((F.col("n_words") < min_words)
                   | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    common = common_lines(rows, stats.where(~base_failed).select("id").distinct(), max_documents)
    left = F.col("word_chars") - F.coalesce("common_chars", F.lit(0))
    return (stats.join(common, "id", "left")
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base_failed.alias("base_failed"),
                    (~base_failed & (left >= min_kept_share * F.col("word_chars"))).alias("kept"), "common_lines"))


def common_lines(rows: DataFrame, passed: DataFrame, max_documents: int) -> DataFrame:
    """``id, common_chars, common_lines`` of the documents that hold lines
    found in over ``max_documents`` different texts of their ``host``.  The
    first holder whose ``id`` is in ``passed`` keeps the line."""
    line = F.col("line")
    lines = materialize(
        rows.select("id", "host", F.xxhash64("text").alias("copy"), "text")
        .select("id", "host", "copy", F.explode(F.split("text", "\n")).alias("line"))
        .select("id", "host", "copy", F.length(F.translate(line, WHITE_SPACE, "")).alias("chars"),
                line_hash(line).alias("hash"))
        .where(F.col("chars") > 0), "lines")
    frequent = (lines.groupBy("host", "hash").agg(F.count_distinct("copy").alias("texts"))
                .where(F.col("texts") > max_documents).drop("texts"))
    held = materialize(lines.join(frequent, ["host", "hash"]), "common-lines")
    keepers = held.join(passed, "id", "left_semi").groupBy("host", "hash").agg(F.min("id").alias("first_id"))
    return (held.join(keepers, ["host", "hash"], "left").where(~F.col("id").eqNullSafe(F.col("first_id")))
            .groupBy("id").agg(F.sum("chars").alias("common_chars"), F.collect_set("hash").alias("common_lines")))


def line_hash(line: Column) -> Column:
    return F.xxhash64(normal_line(line))


def filter_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **rules) -> DataFrame:
    """The documents that the rules keep, with all their columns and with
    common lines removed from the text."""
    verdict = (judge_documents(docs, id_col=id_col, text_col=text_col, **rules).where("kept")
               .groupBy(F.col(id_col).alias("_id")).agg(F.first("common_lines").alias("_common")))
    text = F.col(text_col)
    cleaned = F.array_join(F.filter(F.split(text, "\n"), lambda x: ~F.array_contains("_common", line_hash(x))), "\n")
    return (docs.join(verdict, F.col(id_col) == F.col("_id"))
            .withColumn(text_col, F.when(F.col("_common").isNull(), text).otherwise(cleaned)).select(*docs.columns))
