"""A table where one account writes a third of the posts and one hashtag is
in a third of them; results must equal the SQL statements over the same rows."""

import os
import random
import tempfile

import duckdb
import pytest

from builders import frame, post
from conftest import rows_of, sql_rows
from spreadlens.operators import communities as com
from spreadlens.operators import groups as grp
from spreadlens.operators import polarity as pol


@pytest.fixture(scope="module")
def skewed(spark):
    """Made-up posts: 'hot_acct' writes a third of them; '#surge' is in a third."""
    rnd = random.Random(11)
    users = [f"acct_{i}" for i in range(120)]
    tags = [f"tag{i}" for i in range(40)]
    mentions = [f"desk{i}" for i in range(30)]
    rows = []
    for i in range(3000):
        author = "hot_acct" if i % 3 == 0 else rnd.choice(users)
        camp = users.index(author) // 20 if author != "hot_acct" else 0
        hs = ["surge"] if i % 3 == 1 else []
        hs += [tags[(camp * 5 + rnd.randint(0, 4)) % 40] for _ in range(rnd.randint(0, 2))]
        ms = [mentions[(camp * 4 + rnd.randint(0, 3)) % 30] for _ in range(rnd.randint(0, 2))]
        label = "misinformation" if (camp % 2 == 0) == (rnd.random() < 0.8) else "mainstream"
        rows.append(post(author, label, hashtags=hs, mentions=ms,
                         followers=100 + (hash(author) % 900), friends=50 + (hash(author) % 300)))
    df = frame(spark, rows)
    folder = tempfile.mkdtemp(prefix="run-skew-", dir="/tmp")
    path = os.path.join(folder, "tweets.parquet")
    df.coalesce(1).write.parquet(path)
    tweets = spark.read.parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW tweets AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return tweets, con


def test_polarity_under_skew(skewed):
    tweets, con = skewed
    assert rows_of(pol.user_polarity(tweets)) == sql_rows(con, pol.USER_POLARITY_SQL)


def test_communities_under_skew(skewed):
    tweets, con = skewed
    members = grp.hashtag_group_members(tweets)
    pairs = com.overlap_pairs(members, "hashtag")
    assert rows_of(pairs) == sql_rows(con, com.HASHTAG_OVERLAP_PAIRS_SQL)
    signs = pol.user_signs(pol.user_polarity(tweets))
    got = com.communities(com.eligible_members(members, "hashtag"), pairs, signs, "hashtag")
    assert rows_of(got) == sql_rows(con, com.HASHTAG_COMMUNITIES_SQL)
