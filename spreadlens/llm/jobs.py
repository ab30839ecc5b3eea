"""One job per operator, over a folder of ``<name>.parquet`` tables.

Each takes the session and the folder, runs its operator over the whole
table and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlens.llm import bpe, chat, contamination, grades, html, jaccard, lines, quality, simhash, urls, warc
from spreadlens.sources.tables import read_table
from spreadlens.sources.workspace import scratch_path

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
VOCABULARY = "byte_bpe_50k.tiktoken"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is accepted, by rule or else by the URL language models."""
    pages = read_table(spark, data_dir, "pages").select("page_id", F.col("url").alias("address"))
    judged = urls.judge_urls(pages, URL_RULES, url_col="address")
    return (pages.join(judged, pages["address"].eqNullSafe(judged["url"]))
            .select("page_id", "host", "path", "rule", "verdict", "score"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    found = html.main_text(read_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page in bundles and list the records read back from them."""
    index = warc.write_archives(read_table(spark, data_dir, "pages"), scratch_path(spark, "archives"))
    return warc.read_records(index).select(F.col("record_id").alias("page_id"), "payload_bytes", F.when(
        F.col("record_type") == "response", F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of tokens, with digests of the ids and of the text decoded from them."""
    vocabulary = bpe.read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = read_table(spark, data_dir, "documents")
    ids = F.col("coded.ids")
    return (docs.select("doc_id", bpe.round_trip(F.col("text"), vocabulary).alias("coded"))
            .select("doc_id", F.floor(F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                    F.sha2("coded.decoded", 256).alias("decoded_sha256")))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every turn of the conversations with its repaired role and its part of the formatted text."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade, learnt from the rated ones: toxic, poor or good."""
    docs = read_table(spark, data_dir, "documents")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    ratings = read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))
    rated = docs.select("doc_id", "text").join(grades.draw_rated(ratings), "doc_id")
    return grades.grade_documents(docs, grades.fit_grades(rated, 3))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's length and repetition figures, and whether the quality rules keep it."""
    return quality.judge_documents(read_table(spark, data_dir, "documents")).drop("common_lines")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item's text, with the place and similarity."""
    return contamination.contaminated_passages(read_table(spark, data_dir, "documents"),
                                               read_table(spark, data_dir, "benchmark"))


def duplicate_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the positions of its lines that repeat a line kept elsewhere."""
    docs = read_table(spark, data_dir, "documents")
    found = lines.duplicate_lines(docs).groupBy(F.col("id").alias("doc_id")).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("removed")))).alias("removed_lines"))
    counts = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"))
    return counts.join(found, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("removed_lines"), F.lit(0)).cast("long").alias("n_removed"), "removed_lines")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of word shingles and the group of similar documents it belongs to."""
    return jaccard.similar_documents(read_table(spark, data_dir, "documents"))
