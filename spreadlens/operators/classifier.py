"""Telling posts linked to misinformation from the rest.

Features come from the post's metadata only, never its label: the author
(cleaned handle), its hashtags and mentions, and the posting app, hashed
into a sparse vector; follower and friend counts enter as log-scaled
numbers.  A logistic regression is fitted on Spark ML, so training is
distributed and the fitted pipeline can be saved and reloaded to score
later posts.  Posts whose id is a multiple of 10 are held out.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlens.functions import clean_name, is_misinformation
from spreadlens.operators.posts import hashtag_of, mention_of

#: Width of the hashed token space (2**14 slots).  Wider spaces cut hash
#: collisions for very large vocabularies at the cost of a larger gradient
#: per task; pass ``feature_bits`` to change it.
FEATURE_BITS = 14
#: Posts with ``id_tweet % HOLDOUT_MODULUS == 0`` are held out of training.
HOLDOUT_MODULUS = 10


def _app(source):
    """The posting app's name from its HTML anchor (``<a ...>Name</a>``)."""
    return F.regexp_extract(source, r">([^<]*)<", 1)


def post_features(tweets: DataFrame) -> DataFrame:
    """``id_tweet, tokens, followers_log, friends_log, label`` per labelled post."""
    posts = tweets.where(F.col("type_page").isNotNull() & F.col("Tweet.user").isNotNull())
    user = F.coalesce(clean_name(F.col("Tweet.user.screenName")), F.lit(""))
    hashtags = F.transform(F.filter(F.coalesce(F.col("Tweet.hashtagEntities.text"), F.array()),
                                    lambda t: t.isNotNull()),
                           lambda t: F.concat(F.lit("tag:"), hashtag_of(t)))
    mentions = F.transform(F.filter(F.coalesce(F.col("Tweet.userMentionEntities.screenName"), F.array()),
                                    lambda m: m.isNotNull()),
                           lambda m: F.concat(F.lit("at:"), mention_of(m)))
    tokens = F.concat(
        F.array(F.concat(F.lit("user:"), user), F.concat(F.lit("app:"), F.coalesce(_app(F.col("Tweet.source")), F.lit("")))),
        hashtags, mentions)
    return posts.select(
        "id_tweet",
        tokens.alias("tokens"),
        F.log1p(F.greatest(F.coalesce(F.col("Tweet.user.followersCount"), F.lit(0)), F.lit(0)).cast("double")).alias("followers_log"),
        F.log1p(F.greatest(F.coalesce(F.col("Tweet.user.friendsCount"), F.lit(0)), F.lit(0)).cast("double")).alias("friends_log"),
        is_misinformation(F.col("type_page")).cast("double").alias("label"),
    )


def is_held_out(id_col="id_tweet"):
    return F.pmod(F.col(id_col), F.lit(HOLDOUT_MODULUS)) == 0


def fit_source_classifier(features: DataFrame, reg_param: float = 0.02, max_iter: int = 15,
                          feature_bits: int = FEATURE_BITS, holdout: bool = True) -> PipelineModel:
    """Fit on ``features``; with ``holdout`` the held-out ids are excluded here."""
    train = features.where(~is_held_out()) if holdout else features
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="token_vec", numFeatures=1 << feature_bits, binary=True),
        VectorAssembler(inputCols=["token_vec", "followers_log", "friends_log"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=max_iter, elasticNetParam=0.0),
    ])
    return pipeline.fit(train)


def score_posts(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``id_tweet, probability, predicted`` per distinct post id (copies of
    one post are averaged)."""
    scored = model.transform(features).select(
        "id_tweet", vector_to_array(F.col("probability"))[1].alias("p"))
    return (scored.groupBy("id_tweet").agg(F.avg("p").alias("probability"))
            .select("id_tweet", "probability", (F.col("probability") >= 0.5).alias("predicted")))


def source_label_classifier(tweets: DataFrame, model_path: str | None = None) -> DataFrame:
    """Fit on non-held-out posts, optionally save the model, score held-out posts."""
    features = post_features(tweets)
    model = fit_source_classifier(features)
    if model_path is not None:
        model.write().overwrite().save(model_path)
    return score_posts(model, features.where(is_held_out()))


def load_classifier(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score_later_posts(stored: DataFrame, later: DataFrame, model_path: str) -> DataFrame:
    """Fit on every labelled stored post, save the model to ``model_path``,
    reload it and score the later posts whose id is not among the stored
    ones: ``id_tweet, probability, predicted`` per new post id."""
    model = fit_source_classifier(post_features(stored), holdout=False)
    model.write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    fresh = later.join(stored.select("id_tweet").distinct(), "id_tweet", "left_anti")
    return score_posts(model, post_features(fresh))
