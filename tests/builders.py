"""Small post tables built inside the tests.  Every handle, hashtag and
count here is made up for the tests."""

import datetime
import itertools

from spreadlens import schemas

_ids = itertools.count(1_000_000)


def post(user="a_b", type_page="mainstream", hashtags=(), mentions=(), followers=100, friends=10,
         uid=None, id_tweet=None, post_date=datetime.datetime(2019, 3, 1, 12, 0), tweet_date=None,
         no_user=False, hashtag_array=True, mention_array=True,
         text="made-up text", retweets=0, favourites=0):
    """One row in the stored post layout."""
    user_struct = None if no_user else (
        uid if uid is not None else abs(hash(user)) % 10_000, user.title(), user, "", followers, friends, 0, 0, 0)
    tweet = (
        text, "<a href=\"https://apps.example/x\">App</a>", False, False, favourites, retweets,
        [(h,) for h in hashtags] if hashtag_array else None,
        [(0, m, m) for m in mentions] if mention_array else None,
        user_struct,
    )
    return (id_tweet if id_tweet is not None else next(_ids), post_date, tweet_date, type_page,
            "https://social.example/x", tweet)


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.TWEETS)


def group_members(spark, kind, groups: dict):
    """Long-form groups ``{name: [users]}`` as ``<kind>, user, size``."""
    rows = [(name, u, len(users)) for name, users in groups.items() for u in users]
    return spark.createDataFrame(rows, f"{kind} string, user string, size bigint")


def communities_table(spark, kind, rows):
    """Community rows ``(labels, users, polarity)`` with size and value 0."""
    data = [(sorted(labels), sorted(users), len(users), polarity, 0.0) for labels, users, polarity in rows]
    schema = schemas.COMMUNITIES_HASHTAG if kind == "hashtag" else schemas.COMMUNITIES_MENTION
    return spark.createDataFrame(data, schema)
