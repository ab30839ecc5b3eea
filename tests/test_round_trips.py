"""Round trips through the text formats the library reads and writes."""

import os
import tempfile

from pyspark.sql import functions as F

from conftest import rows_of, sf_dir
from spreadlens import schemas
from spreadlens.operators import polarity as pol
from spreadlens.sources import read_tweets, register_views, table_path


def test_posts_survive_a_json_round_trip(spark):
    tweets = read_tweets(spark, table_path(sf_dir("odd"), "tweets"))
    path = os.path.join(tempfile.mkdtemp(prefix="run-json-", dir="/tmp"), "tweets")
    tweets.write.json(path)
    again = read_tweets(spark, path, fmt="json")
    assert again.schema == schemas.TWEETS
    assert rows_of(pol.user_polarity(again)) == rows_of(pol.user_polarity(tweets))


def test_two_collections_with_reader_options_in_one_job(spark):
    tweets = read_tweets(spark, table_path(sf_dir("odd"), "tweets"))
    folder = tempfile.mkdtemp(prefix="run-json-", dir="/tmp")
    tweets.write.option("compression", "gzip").json(f"{folder}/posts")
    tweets.limit(5).write.option("lineSep", ";;").mode("append").json(f"{folder}/posts")
    first = read_tweets(spark, f"{folder}/posts", fmt="json", pathGlobFilter="*.gz")
    second = read_tweets(spark, f"{folder}/posts", fmt="json", pathGlobFilter="*.json", lineSep=";;")
    assert first.count() == tweets.count() and rows_of(second) == rows_of(tweets.limit(5))


def test_tables_can_be_queried_with_sql(spark):
    assert "tweets" in register_views(spark, sf_dir("sf0.001"))
    by_sql = spark.sql("SELECT type_page AS polarity, count(type_page) AS tweets FROM tweets GROUP BY type_page")
    by_api = read_tweets(spark, table_path(sf_dir("sf0.001"), "tweets")).groupBy(
        F.col("type_page").alias("polarity")).agg(F.count("type_page").alias("tweets"))
    assert rows_of(by_sql) == rows_of(by_api)
