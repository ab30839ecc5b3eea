"""One function per analysis, taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the post tables as ``tweets.parquet``,
``tweet_docs.parquet`` and ``tweet_updates.parquet``.  Each function returns
a lazy DataFrame; jobs whose definition includes saving a table and reading
it back write under the session's shared checkpoint folder.

Report jobs also log their totals (logger ``spreadlens.reports``, level INFO);
the totals are only computed if somebody listens.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlens import schemas
from spreadlens.operators import activity
from spreadlens.operators import classifier
from spreadlens.operators import communities as com
from spreadlens.operators import components
from spreadlens.operators import coordination
from spreadlens.operators import engagement
from spreadlens.operators import exports
from spreadlens.operators import groups as grp
from spreadlens.operators import mentions
from spreadlens.operators import origins
from spreadlens.operators import overview
from spreadlens.operators import polarity as pol
from spreadlens.operators import posts
from spreadlens.operators import reuse
from spreadlens.operators import source_types as st
from spreadlens.operators import updates
from spreadlens.operators import vocabulary as voc
from spreadlens.operators.posts import HASHTAG, MENTION
from spreadlens.plans.refresh import refresh
from spreadlens.plans.run_all import run_all
from spreadlens.sources import (documents, materialize, read_saved, read_table, read_tweets,
                                save_table, scratch_path, table_path)
from spreadlens.streaming import analyses as streams
from spreadlens.streaming import tables as stream_tables

reports = logging.getLogger("spreadlens.reports")


def _report(title: str, totals: DataFrame, limit: int = 20) -> None:
    """Log the first rows of a small table of totals."""
    if reports.isEnabledFor(logging.INFO):
        for row in totals.limit(limit).collect():
            reports.info("%s: %s", title, ", ".join(f"{name} {value}" for name, value in row.asDict().items()))


def tweets_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored posts of ``data_dir``."""
    return read_tweets(spark, table_path(data_dir, "tweets"))


# --- account leaning -------------------------------------------------------

def user_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and rounded friends/followers ratio: posts and the share on each side."""
    return pol.user_polarity(tweets_of(spark, data_dir))


def polarized_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity rows with one side above 75% over more than five posts."""
    return pol.polarized_users(pol.user_polarity(tweets_of(spark, data_dir)))


def likely_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarized accounts followed by more accounts than they follow."""
    return pol.likely_sources(pol.user_polarity(tweets_of(spark, data_dir)))


def strong_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarized accounts whose rounded friends/followers ratio is 0."""
    return pol.strong_sources(pol.user_polarity(tweets_of(spark, data_dir)))


def polarity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per polarity tier and how many lean to each side."""
    return pol.polarity_summary(pol.user_polarity(tweets_of(spark, data_dir)))


def user_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One leaning sign per account."""
    return pol.user_signs(pol.user_polarity(tweets_of(spark, data_dir)))


def likely_source_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags ranked by how many likely-source accounts use them."""
    tweets = tweets_of(spark, data_dir)
    return pol.likely_source_hashtags(tweets, pol.user_polarity(tweets))


def cross_source_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts posting on both sides, with post counts on each."""
    return pol.cross_source_users(tweets_of(spark, data_dir))


# --- vocabularies ----------------------------------------------------------

def distinct_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct raw hashtag texts."""
    return voc.distinct_hashtags(tweets_of(spark, data_dir))


def distinct_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct raw mentioned handles."""
    return voc.distinct_mentions(tweets_of(spark, data_dir))


def hashtag_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct raw hashtag texts."""
    return voc.hashtag_count(tweets_of(spark, data_dir))


def mention_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct raw mentioned handles."""
    return voc.mention_count(tweets_of(spark, data_dir))


def approx_hashtag_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw hashtag texts, estimated from an HLL sketch."""
    return voc.approx_hashtag_count(tweets_of(spark, data_dir))


def approx_mention_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw mentioned handles, estimated from an HLL sketch."""
    return voc.approx_mention_count(tweets_of(spark, data_dir))


def vocabulary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw hashtag and mentioned handle as (kind, value);
    reports how many there are of each."""
    found = voc.vocabulary(tweets_of(spark, data_dir))
    _report("distinct values", found.groupBy("kind").count())
    return found


# --- source types ----------------------------------------------------------

def source_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw source label, the sorted accounts that posted it."""
    return st.source_audience(tweets_of(spark, data_dir))


def source_audience_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw source label and account."""
    return st.source_audience_members(tweets_of(spark, data_dir))


def tweets_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per raw source label."""
    return st.tweets_per_source(tweets_of(spark, data_dir))


def users_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct author ids per raw source label."""
    return st.users_per_source(tweets_of(spark, data_dir))


def source_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and distinct author ids per raw source label; reports both listings."""
    found = st.source_counts(tweets_of(spark, data_dir))
    _report("posts per source", found.select("type_page", "tweets"))
    _report("users per source", found.select("type_page", "users"))
    return found


def approx_users_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author ids per raw source label, estimated from HLL sketches."""
    return st.approx_users_per_source(tweets_of(spark, data_dir))


def tweets_per_source_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per UTC day on each side."""
    return st.tweets_per_source_daily(tweets_of(spark, data_dir))


# --- entities, groups and reuse ---------------------------------------------

def entity_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hashtag or mention occurrence with its author."""
    return posts.entity_occurrences(tweets_of(spark, data_dir))


def user_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned account names that stand for several raw handles."""
    return posts.user_name_collisions(tweets_of(spark, data_dir))


def handle_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.handle_changes(tweets_of(spark, data_dir))


def hashtag_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per lower-cased hashtag, for hashtags with more than five."""
    return grp.hashtag_groups(tweets_of(spark, data_dir))


def mention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per cleaned mentioned handle, for handles with more than five."""
    return grp.mention_groups(tweets_of(spark, data_dir))


def hashtag_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the hashtag groups."""
    return grp.hashtag_group_members(tweets_of(spark, data_dir))


def mention_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the mention groups."""
    return grp.mention_group_members(tweets_of(spark, data_dir))


def approx_users_per_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per hashtag, estimated from HLL sketches."""
    return grp.approx_users_per_hashtag(tweets_of(spark, data_dir))


def hashtag_leaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed member signs and leaning per hashtag group."""
    tweets = tweets_of(spark, data_dir)
    return grp.group_leaning(grp.hashtag_group_members(tweets),
                             pol.user_signs(pol.user_polarity(tweets)), HASHTAG)


def mention_leaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed member signs and leaning per mention group."""
    tweets = tweets_of(spark, data_dir)
    return grp.group_leaning(grp.mention_group_members(tweets),
                             pol.user_signs(pol.user_polarity(tweets)), MENTION)


def reuse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active account, each entity's occurrences as a share of its posts."""
    return reuse.reuse_profile(tweets_of(spark, data_dir))


def hashtag_reusers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts repeating a hashtag in at least 50% or 75% of their posts."""
    return reuse.hashtag_reusers(reuse.reuse_profile(tweets_of(spark, data_dir)))


def mention_reusers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts repeating a mention in at least 50% or 75% of their posts."""
    return reuse.mention_reusers(reuse.reuse_profile(tweets_of(spark, data_dir)))


def suspected_bot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts repeating a hashtag or a mention, per threshold."""
    return reuse.suspected_bot_counts(reuse.reuse_profile(tweets_of(spark, data_dir)))


def suspected_bot_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspected bots per threshold and leaning sign."""
    tweets = tweets_of(spark, data_dir)
    return reuse.suspected_bot_polarity(reuse.reuse_profile(tweets),
                                        pol.user_signs(pol.user_polarity(tweets)))


# --- influence, engagement and origins ----------------------------------------

def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts by influence in the network of who mentions whom."""
    return mentions.mention_influence(tweets_of(spark, data_dir))


def cross_side_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions within and between accounts leaning to either side."""
    tweets = tweets_of(spark, data_dir)
    return mentions.cross_side_mentions(tweets, pol.user_signs(pol.user_polarity(tweets)))


def engagement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retweets and favourites on both sides, each post in its latest version."""
    return engagement.engagement_report(_latest_posts(spark, data_dir))


def hashtag_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each hashtag caught on, its first accounts and their leaning."""
    tweets = tweets_of(spark, data_dir)
    return origins.hashtag_origins(tweets, pol.user_signs(pol.user_polarity(tweets)))


def copied_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that several accounts posted word for word, and who was first."""
    return origins.copied_messages(tweets_of(spark, data_dir))


def posting_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """How evenly, how fast and how much around the clock each active account posts."""
    return activity.posting_rhythm(tweets_of(spark, data_dir))


def weekly_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading hashtags of each week, with their users of the week before."""
    return activity.weekly_top_hashtags(tweets_of(spark, data_dir))


def coordinated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of accounts that push nearly the same mix of hashtags and mentions."""
    return coordination.coordinated_accounts(reuse.reuse_profile(tweets_of(spark, data_dir)))


def account_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity, leaning, likely source, suspected bot, communities and influence of each account."""
    tweets = tweets_of(spark, data_dir)
    return overview.account_overview(tweets, _materialized(pol.user_polarity(tweets)), reuse.reuse_profile(tweets),
                                     com.merged_communities(*_both_communities(tweets)), mentions.mention_influence(tweets))


# --- overlap pairs and communities -------------------------------------------

def _materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back; a stage read by
    several later joins is computed once."""
    return materialize(df)


def _members(tweets: DataFrame, kind: str) -> DataFrame:
    edges = grp.entity_edges(tweets, kind)
    return _materialized(grp.members_from_edges(edges, kind))


def _signs(tweets: DataFrame) -> DataFrame:
    return _materialized(pol.user_signs(pol.user_polarity(tweets)))


def _communities_of(tweets: DataFrame, kind: str, signs: DataFrame | None = None) -> DataFrame:
    members = _members(tweets, kind)
    pairs = com.overlap_pairs(members, kind)
    signs = signs if signs is not None else _signs(tweets)
    return com.communities(com.eligible_members(members, kind), pairs, signs, kind)


def _both_communities(tweets: DataFrame) -> tuple[DataFrame, DataFrame]:
    signs = _signs(tweets)
    return (_materialized(_communities_of(tweets, HASHTAG, signs)),
            _materialized(_communities_of(tweets, MENTION, signs)))


def hashtag_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag pairs whose smaller audience lies at least 80% in the larger."""
    return com.overlap_pairs(_members(tweets_of(spark, data_dir), HASHTAG), HASHTAG)


def hashtag_overlap_pairs_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same pairs with an exact 80% boundary."""
    return com.overlap_pairs(_members(tweets_of(spark, data_dir), HASHTAG), HASHTAG, boundary="exact")


def mention_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mention pairs whose smaller audience lies at least 80% in the larger."""
    return com.overlap_pairs(_members(tweets_of(spark, data_dir), MENTION), MENTION)


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag communities: anchor, direct partners, the anchor's accounts, leaning."""
    return _communities_of(tweets_of(spark, data_dir), HASHTAG)


def mention_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mention communities: anchor, direct partners, the anchor's accounts, leaning."""
    return _communities_of(tweets_of(spark, data_dir), MENTION)


def community_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching hashtag and mention communities of equal leaning."""
    return com.overlap_pair_rows(*_both_communities(tweets_of(spark, data_dir)))


def merged_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching communities merged per smaller membership and leaning."""
    return com.merged_communities(*_both_communities(tweets_of(spark, data_dir)))


def top_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty largest distinct merged communities."""
    return com.top_communities(merged_communities(spark, data_dir))


def community_bot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspected bots per merged community."""
    tweets = tweets_of(spark, data_dir)
    merged = com.merged_communities(*_both_communities(tweets))
    bots = reuse.suspected_bots(reuse.reuse_profile(tweets))
    bots50 = bots.where((F.col("threshold") == 50) & (F.col("kind") == "either")).select("user")
    return com.community_bot_share(merged, bots50)


def hashtag_overlap_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the hashtag overlap relation."""
    pairs = hashtag_overlap_pairs(spark, data_dir)
    return components.connected_components(pairs, "anchor", "partner", HASHTAG)


def mention_overlap_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the mention overlap relation."""
    pairs = mention_overlap_pairs(spark, data_dir)
    return components.connected_components(pairs, "anchor", "partner", MENTION)


# --- chart exports -----------------------------------------------------------

def hashtag_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows per hashtag of strongly one-sided communities."""
    return exports.chart_rows(_communities_of(tweets_of(spark, data_dir), HASHTAG), HASHTAG)


def hashtag_chart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows per large, fully one-sided hashtag community."""
    return exports.chart_summary(_communities_of(tweets_of(spark, data_dir), HASHTAG), HASHTAG)


def mention_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows per mention of strongly one-sided communities."""
    return exports.chart_rows(_communities_of(tweets_of(spark, data_dir), MENTION), MENTION)


def mention_chart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows per large, fully one-sided mention community."""
    return exports.chart_summary(_communities_of(tweets_of(spark, data_dir), MENTION), MENTION)


def community_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows per label of every merged community."""
    return exports.community_chart_rows(merged_communities(spark, data_dir))


# --- decoding, merging and saved-table reports --------------------------------

def tweet_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines the decoder rejects, with the first reason."""
    return documents.tweet_rejects(read_table(spark, data_dir, "tweet_docs"))


def normalize_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines decoded into posts in the stored layout."""
    return documents.normalize_tweets(read_table(spark, data_dir, "tweet_docs"))


def upsert_tweet_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts merged with the later crawl, one row per post id."""
    stored = tweets_of(spark, data_dir)
    fresh = read_tweets(spark, table_path(data_dir, "tweet_updates"), schema=schemas.TWEET_UPDATES)
    return updates.upsert_tweet_updates(stored, fresh)


def _latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post id after the later crawl, with label, author and engagement only."""
    fresh = read_tweets(spark, table_path(data_dir, "tweet_updates"), schema=schemas.TWEET_UPDATES)
    return updates.upsert_tweet_updates(updates.polarity_columns(tweets_of(spark, data_dir)), updates.polarity_columns(fresh))


def user_polarity_after_updates(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """Merge the later crawl, recompute polarity and replace the polarity
    table at ``saved`` (by default a new one under the shared folder);
    returns the table as saved."""
    path = saved or scratch_path(spark, "polarity")
    save_table(pol.user_polarity(_latest_posts(spark, data_dir)), path, mode="overwrite")
    return read_saved(spark, path, schemas.POLARITY)


def _saved(spark: SparkSession, df: DataFrame, label: str, schema) -> DataFrame:
    path = scratch_path(spark, label)
    save_table(df, path)
    return read_saved(spark, path, schema)


def polarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three tier listings, read from a saved polarity table; reports each
    tier's total and how many lean to either side."""
    saved = _saved(spark, pol.user_polarity(tweets_of(spark, data_dir)), "polarity", schemas.POLARITY)
    _report("accounts", pol.polarity_summary(saved))
    return pol.polarity_tiers(saved)


def suspected_bot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of heavy reusers by kind and threshold, from a saved profile."""
    saved = _saved(spark, reuse.reuse_profile(tweets_of(spark, data_dir)), "socialbot", schemas.SOCIALBOT)
    return reuse.suspected_bot_report(saved)


def chart_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the three community tables, then write the five chart files
    from the saved tables; returns rows written per file."""
    tweets = tweets_of(spark, data_dir)
    hashtag_c, mention_c = _both_communities(tweets)
    hashtag_c = _saved(spark, hashtag_c, "communitiesHashtag", schemas.COMMUNITIES_HASHTAG)
    mention_c = _saved(spark, mention_c, "communitiesMention", schemas.COMMUNITIES_MENTION)
    merged = _saved(spark, com.merged_communities(hashtag_c, mention_c), "communities", schemas.COMMUNITIES)
    return exports.write_chart_exports(spark, hashtag_c, mention_c, merged, scratch_path(spark, "charts"))


def analysis_run_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every analysis from posts to the eight tables and five chart files,
    into a fresh folder under the shared checkpoint folder."""
    return run_all(spark, tweets_of(spark, data_dir), scratch_path(spark, "analysis"))


def analysis_refresh(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Take in the raw export and the later crawl, then bring every saved
    table and chart file in ``out`` up to date (by default a fresh folder
    under the shared one)."""
    later = read_tweets(spark, table_path(data_dir, "tweet_updates"), schema=schemas.TWEET_UPDATES)
    return refresh(spark, tweets_of(spark, data_dir), read_table(spark, data_dir, "tweet_docs"), later,
                   out or scratch_path(spark, "refresh"))


# --- streams -----------------------------------------------------------------------

def _tweet_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.read_table_stream(spark, table_path(data_dir, "tweets"), schemas.TWEETS)


def _run_stream(spark: SparkSession, keep, label: str, out: str | None) -> str:
    """Bring the table in ``out`` up to date.  A later run with the same
    folder goes on where the last one stopped; without one, it starts afresh."""
    out = out or scratch_path(spark, label)
    stream_tables.run_to_end(keep(f"{out}/table", f"{out}/checkpoint"))
    return f"{out}/table"


def stream_user_polarity(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """User polarity kept current over posts read as a stream."""
    posts = _tweet_stream(spark, data_dir)
    path = _run_stream(spark, lambda p, c: streams.keep_polarity(posts, p, c), "polarity-stream", out)
    return streams.current_polarity(spark, path)


def stream_hashtag_groups(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Hashtag groups kept current over posts read as a stream."""
    posts = _tweet_stream(spark, data_dir)
    path = _run_stream(spark, lambda p, c: streams.keep_hashtag_edges(posts, p, c), "hashtag-stream", out)
    return streams.current_hashtag_groups(spark, path)


def stream_tweets_per_source(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Posts per raw source label kept current over a stream."""
    posts = _tweet_stream(spark, data_dir)
    path = _run_stream(spark, lambda p, c: streams.keep_source_counts(posts, p, c), "source-stream", out)
    return streams.current_source_counts(spark, path)


def stream_daily_source_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Daily counts per side over a stream, with event-time windows."""
    posts = _tweet_stream(spark, data_dir)
    path = _run_stream(spark, lambda p, c: streams.keep_daily_counts(posts, p, c), "daily-stream", out)
    return streams.current_daily_counts(spark, path)


# --- classifier ------------------------------------------------------------------

def source_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on posts whose id is not a multiple of 10, save the fitted
    pipeline under the shared folder, and score the held-out posts."""
    return classifier.source_label_classifier(tweets_of(spark, data_dir), scratch_path(spark, "classifier"))


def suspected_bot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users behind each suspected-bot count: ``threshold, kind, user``."""
    saved = _saved(spark, reuse.reuse_profile(tweets_of(spark, data_dir)), "socialbot", schemas.SOCIALBOT)
    return reuse.suspected_bots(saved)


def score_later_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all stored posts, save and reload the model, and score the new
    posts of the later crawl (ids not stored yet)."""
    later = read_tweets(spark, table_path(data_dir, "tweet_updates"), schema=schemas.TWEET_UPDATES)
    return classifier.score_later_posts(tweets_of(spark, data_dir), later, scratch_path(spark, "classifier"))
