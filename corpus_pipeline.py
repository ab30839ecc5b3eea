"""Preparation of a text corpus, stage by stage.

Each stage takes the documents that the one before kept and returns a
DataFrame, which is written as Parquet and read again for the next one.  All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlens.llm import bpe, contamination, lines, quality, simhash
from spreadlens.sources.tables import read_table
from spreadlens.sources.workspace import discard, materialize


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their hosts' common lines."""
    return quality.filter_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that repeat a line kept elsewhere."""
    return lines.drop_duplicate_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    groups = simhash.near_duplicates(docs, words=3, max_bits=3)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return contamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids, by the vocabulary in the folder TOKENIZER_DIR,
    and whether decoding them gives the text back."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = docs.withColumn("coded", bpe.round_trip(F.col("text"), vocabulary))
    same = F.col("coded.decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "lang", "source", F.floor(F.octet_length("coded.ids") / 4).alias("n_tokens"),
                        F.col("coded.ids").alias("token_ids"), same.alias("round_trip"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("byte-level BPE", tokenization),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        kept = materialize(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
        discard(docs)
        docs = kept
    return docs
