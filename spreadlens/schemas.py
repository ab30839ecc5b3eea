"""Declared schemas of the post table and of the eight derived tables."""

from pyspark.sql import types as T

HASHTAG_ENTITY = T.StructType([T.StructField("text", T.StringType())])

MENTION_ENTITY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("screenName", T.StringType()),
])

USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("screenName", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("followersCount", T.IntegerType()),
    T.StructField("friendsCount", T.IntegerType()),
    T.StructField("favouritesCount", T.IntegerType()),
    T.StructField("statusesCount", T.IntegerType()),
    T.StructField("listedCount", T.IntegerType()),
])

TWEET = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("isFavorited", T.BooleanType()),
    T.StructField("isRetweeted", T.BooleanType()),
    T.StructField("favouriteCount", T.IntegerType()),
    T.StructField("retweetCount", T.IntegerType()),
    T.StructField("hashtagEntities", T.ArrayType(HASHTAG_ENTITY)),
    T.StructField("userMentionEntities", T.ArrayType(MENTION_ENTITY)),
    T.StructField("user", USER),
])

#: One stored post.  Times are UTC wall-clock values (``timestamp_ntz``).
TWEETS = T.StructType([
    T.StructField("id_tweet", T.LongType()),
    T.StructField("postDate", T.TimestampNTZType()),
    T.StructField("tweetDate", T.TimestampNTZType()),
    T.StructField("type_page", T.StringType()),
    T.StructField("url_tweet", T.StringType()),
    T.StructField("Tweet", TWEET),
])

#: A re-fetched or new post from a later crawl.
TWEET_UPDATES = T.StructType(TWEETS.fields + [T.StructField("crawlDate", T.TimestampNTZType())])

FONTS = T.StructType([
    T.StructField("font", T.StringType()),
    T.StructField("users", T.ArrayType(T.StringType())),
])

POLARITY = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("misinformation", T.DoubleType()),
    T.StructField("information", T.DoubleType()),
    T.StructField("tweets", T.LongType()),
    T.StructField("friends_followers", T.DoubleType()),
])

SOCIALBOT = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("tweets_count", T.LongType()),
    T.StructField("hashtags", T.ArrayType(T.StructType([
        T.StructField("hashtag", T.StringType()),
        T.StructField("percentage", T.DoubleType())]))),
    T.StructField("mentions", T.ArrayType(T.StructType([
        T.StructField("mention", T.StringType()),
        T.StructField("percentage", T.DoubleType())]))),
])


def _groups(entity: str) -> T.StructType:
    return T.StructType([
        T.StructField(entity, T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("users", T.ArrayType(T.StringType())),
    ])


def _communities(labels: str) -> T.StructType:
    return T.StructType([
        T.StructField(labels, T.ArrayType(T.StringType())),
        T.StructField("users", T.ArrayType(T.StringType())),
        T.StructField("size", T.LongType()),
        T.StructField("polarity", T.StringType()),
        T.StructField("polarity_value", T.DoubleType()),
    ])


HASHTAGS_GROUP = _groups("hashtag")
MENTIONS_GROUP = _groups("mention")
COMMUNITIES_HASHTAG = _communities("hashtags")
COMMUNITIES_MENTION = _communities("mentions")
COMMUNITIES = T.StructType([
    T.StructField("hashtags_mentions", T.ArrayType(T.StringType())),
    T.StructField("users", T.ArrayType(T.StringType())),
    T.StructField("size", T.LongType()),
    T.StructField("polarity", T.StringType()),
])
