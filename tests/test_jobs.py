"""Saving, resuming, streaming restarts and the classifier's held-out quality."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import rows_of, sf_dir
from spreadlens import schemas
from spreadlens.functions import with_global_position
from spreadlens.operators import classifier
from spreadlens.operators import polarity as pol
from spreadlens.plans import jobs
from spreadlens.sources import read_tweets, save_table, table_path
from spreadlens.streaming import analyses as streams
from spreadlens.streaming import tables as stream_tables


def _fresh(label):
    return tempfile.mkdtemp(prefix=f"run-{label}-", dir="/tmp")


def test_default_save_refuses_to_overwrite(spark):
    out = os.path.join(_fresh("save"), "polarity")
    df = spark.createDataFrame([("a", 1.0)], "user string, x double")
    save_table(df, out)
    with pytest.raises(AnalysisException):
        save_table(df, out)
    save_table(df, out, mode="overwrite")
    assert spark.read.parquet(out).count() == 1


def test_later_crawl_replaces_the_saved_polarity_table(spark):
    saved = os.path.join(_fresh("polarity"), "polarity")
    save_table(jobs.user_polarity(spark, sf_dir("sf0.001")), saved)
    before = rows_of(spark.read.parquet(saved))
    after = rows_of(jobs.user_polarity_after_updates(spark, sf_dir("sf0.001"), saved))
    assert rows_of(spark.read.parquet(saved)) == after != before


def test_chart_exports_write_every_chart_in_full(spark):
    """The files hold the rows of their queries, with labels unchanged."""
    got = {r["export"]: r["rows"] for r in jobs.chart_exports(spark, sf_dir("odd")).collect()}
    queries = {"communitiesHashtag99": jobs.hashtag_chart_rows, "communitiesHashtagMin": jobs.hashtag_chart_summary,
               "communitiesMention99": jobs.mention_chart_rows, "communitiesMentionMin": jobs.mention_chart_summary,
               "communities": jobs.community_chart_rows}
    assert got == {name: query(spark, sf_dir("odd")).count() for name, query in queries.items()}


def _split_into_files(spark, scale, parts):
    """Copy the post table into ``parts`` files holding consecutive slices
    of the rows in stored (arrival) order, written one after another."""
    folder = _fresh("posts")
    src = read_tweets(spark, table_path(sf_dir(scale), "tweets"))
    ordered = with_global_position(src.withColumn("_arrival", F.monotonically_increasing_id()),
                                   [F.asc("_arrival")], "_pos").cache()
    total = ordered.count()
    files = []
    for i in range(parts):
        part = os.path.join(folder, f"slice{i}")
        (ordered.where((F.col("_pos") >= i * total // parts) & (F.col("_pos") < (i + 1) * total // parts))
         .drop("_arrival", "_pos").coalesce(1).write.parquet(part))
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        files.append(os.path.join(part, name))
    ordered.unpersist()
    return folder, files, src


def test_replayed_batch_is_not_counted_twice(spark):
    out = _fresh("replay")
    batch = spark.createDataFrame([("mainstream", 3)], "type_page string, tweets long")
    write = stream_tables.batch_writer(out)
    write(batch, 0)
    write(batch.withColumn("tweets", F.lit(5).cast("long")), 1)
    write(batch.withColumn("tweets", F.lit(5).cast("long")), 1)
    assert rows_of(stream_tables.read_current(spark, out, ["type_page"])) == [("mainstream", 5)]


def test_classifier_beats_majority_on_held_out_posts(spark):
    tweets = read_tweets(spark, table_path(sf_dir("sf0.01"), "tweets"))
    model_dir = os.path.join(_fresh("model"), "model")
    scored = classifier.source_label_classifier(tweets, model_dir)
    labels = (tweets.where("type_page IS NOT NULL AND Tweet.user IS NOT NULL AND id_tweet % 10 = 0")
              .groupBy("id_tweet")
              .agg(F.max((F.lower("type_page") == "misinformation").cast("double")).alias("label")))
    joined = scored.join(labels, "id_tweet")
    assert joined.count() == labels.count() == scored.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(joined)
    acc, share = joined.select(F.avg((F.col("predicted") == (F.col("label") == 1)).cast("double")),
                               F.avg("label")).first()
    assert auc >= 0.75
    assert acc >= max(share, 1 - share) + 0.03
    reloaded = classifier.load_classifier(model_dir)
    again = classifier.score_posts(reloaded, classifier.post_features(tweets).where(classifier.is_held_out()))
    assert rows_of(again.select("id_tweet", "predicted")) == rows_of(scored.select("id_tweet", "predicted"))


def test_streams_over_no_posts_give_empty_tables(spark):
    incoming = _fresh("empty-in")
    out = _fresh("empty-out")
    posts = streams.read_stream(spark, incoming, schemas.TWEETS)
    stream_tables.run_to_end(streams.keep_polarity(posts, f"{out}/p", f"{out}/pc"))
    stream_tables.run_to_end(streams.keep_hashtag_edges(posts, f"{out}/e", f"{out}/ec"))
    assert streams.current_polarity(spark, f"{out}/p").count() == 0
    assert streams.current_hashtag_groups(spark, f"{out}/e").count() == 0
    assert streams.current_daily_counts(spark, f"{out}/d").columns == ["day", "label", "tweets"]


def test_compacted_stream_table_reads_the_same(spark):
    out = _fresh("compact")
    write = stream_tables.batch_writer(f"{out}/t")
    schema = "type_page string, tweets long"
    write(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    write(spark.createDataFrame([("a", 3)], schema), 1)
    snap = stream_tables.compact(spark, f"{out}/t", ["type_page"], f"{out}/snap1")
    write(spark.createDataFrame([("b", 5), ("c", 1)], schema), 2)
    full = rows_of(stream_tables.read_current(spark, f"{out}/t", ["type_page"]))
    via_snapshot = rows_of(stream_tables.read_current(spark, f"{out}/t", ["type_page"], snapshot=snap))
    assert full == via_snapshot == [("a", 3), ("b", 5), ("c", 1)]
    snap2 = stream_tables.compact(spark, f"{out}/t", ["type_page"], f"{out}/snap2", previous=snap)
    assert rows_of(stream_tables.read_current(spark, f"{out}/t", ["type_page"], snapshot=snap2)) == full


def test_saved_classifier_scores_new_posts_of_a_later_crawl(spark):
    stored = read_tweets(spark, table_path(sf_dir("sf0.01"), "tweets"))
    later = read_tweets(spark, table_path(sf_dir("sf0.01"), "tweet_updates"), schema=schemas.TWEET_UPDATES)
    scored = classifier.score_later_posts(stored, later, os.path.join(_fresh("later"), "model"))
    new_ids = later.join(stored.select("id_tweet"), "id_tweet", "left_anti")
    labels = (new_ids.where("type_page IS NOT NULL AND Tweet.user IS NOT NULL").groupBy("id_tweet")
              .agg(F.max((F.lower("type_page") == "misinformation").cast("double")).alias("label")))
    joined = scored.join(labels, "id_tweet")
    assert joined.count() == scored.count() == labels.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(joined)
    assert auc >= 0.75
