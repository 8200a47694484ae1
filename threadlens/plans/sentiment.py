"""Sentiment reports on the exploration path: stop words removed before scoring.

The scheduled scoring jobs (``trends``) score the cleaned text as it is; these
reports first drop stop words, so words such as ``not``, ``but`` and ``very``
vanish and ``not good`` scores as ``good``. The text shown is the one before
removal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.sentiment import score_text
from threadlens.operators.ranking import global_position
from threadlens.operators.words import without_stop_words
from threadlens.plans import tables
from threadlens.plans.exploration import cleaned
from threadlens.settings import ensure_checkpoint_dir


def title_sentiment(spark: SparkSession, d: str) -> DataFrame:
    """Score the cleaned title of every stored post against the lexicon (stop words kept)."""
    c = cleaned(spark, d, "title")
    scored = score_text(c, "clean_text", tables.lexicon(spark, d), "uuid", "sentiment")
    return scored.select("uuid", "subreddit", "api_timestamp", "clean_text", "sentiment")


def notebook_scores(spark: SparkSession, d: str, source: str = "title") -> DataFrame:
    """(uuid, subreddit, clean_text, sentiment_score) with stop words removed before scoring."""
    c = cleaned(spark, d, source)
    c = without_stop_words(c, "clean_text", tables.stop_words(spark, d), "uuid", "_kept")
    scored = score_text(c, "_kept", tables.lexicon(spark, d), "uuid", "sentiment_score")
    return scored.select("uuid", "subreddit", "clean_text", "sentiment_score")


def ranked(scored: DataFrame) -> DataFrame:
    """``scored`` with its ``position``, most negative first, ties by uuid.

    The scores are stored before they are sorted: a range sort first samples its
    input, which would clean and score every text twice.
    """
    ensure_checkpoint_dir(scored.sparkSession)
    out = global_position(scored.checkpoint(), [F.asc("sentiment_score"), F.asc("uuid")])
    return out.select("position", "uuid", "subreddit", "clean_text", "sentiment_score")


def title_sentiment_ranking(spark: SparkSession, d: str) -> DataFrame:
    """Every titled post ranked by stop-word-removed sentiment, most negative first."""
    return ranked(notebook_scores(spark, d))


def body_sentiment_ranking(spark: SparkSession, d: str) -> DataFrame:
    """Every post body and every comment ranked among its kind by stop-word-removed sentiment, most negative first."""
    posts, comments = (ranked(notebook_scores(spark, d, source)) for source in ("selftext", "body"))
    return posts.select(F.lit("post").alias("kind"), "*").unionByName(comments.select(F.lit("comment").alias("kind"), "*"))


def most_positive_titles(spark: SparkSession, d: str) -> DataFrame:
    """The five titles scoring most positive, ties by uuid."""
    return notebook_scores(spark, d).orderBy(F.desc("sentiment_score"), F.asc("uuid")).limit(5)


def mean_title_sentiment_by_subreddit(spark: SparkSession, d: str) -> DataFrame:
    """Unweighted mean title sentiment per community, neutral titles included."""
    s = notebook_scores(spark, d)
    return s.groupBy("subreddit").agg(
        F.avg(F.col("sentiment_score").cast("double")).alias("mean_sentiment"),
        F.count(F.lit(1)).alias("n"),
    )


def mean_selftext_sentiment_by_subreddit(spark: SparkSession, d: str) -> DataFrame:
    """Unweighted mean post-body sentiment per community on the stop-word-removed path."""
    s = notebook_scores(spark, d, "selftext")
    return s.groupBy("subreddit").agg(
        F.avg(F.col("sentiment_score").cast("double")).alias("mean_sentiment"),
        F.count(F.lit(1)).alias("n"),
    )


def comment_sentiment_by_post(spark: SparkSession, d: str) -> DataFrame:
    """Each discussed post's title sentiment beside the mean of its scored comments."""
    cs = tables.comment_scores(spark, d).select(
        F.col("comment_uid").alias("uuid"), F.col("sentiment_score_title").cast("double").alias("s")
    )
    c = tables.comments(spark, d).select("uuid", "submission_id").filter(F.col("submission_id").isNotNull())
    per_post = cs.join(c, "uuid").groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("n_scored"), F.avg("s").alias("mean_comment_sentiment")
    )
    ps = tables.post_scores(spark, d).select(
        F.col("post_uid").alias("uuid"), F.col("sentiment_score_title").cast("double").alias("s")
    )
    p = tables.posts(spark, d).select("uuid", F.col("id").alias("submission_id"))
    post_side = ps.join(p, "uuid").groupBy("submission_id").agg(F.avg("s").alias("post_sentiment"))
    return per_post.join(post_side, "submission_id", "left").select(
        "submission_id", "n_scored", "mean_comment_sentiment", "post_sentiment"
    )


# Reference SQL (DuckDB) for the comparison of post and comment sentiment.
COMMENT_SENTIMENT_BY_POST_SQL = """
WITH cs AS (
  SELECT c.submission_id, CAST(s.sentiment_score_title AS DOUBLE) AS v
  FROM comment_scores s JOIN forum_comments c ON c.uuid = s.comment_uid
  WHERE c.submission_id IS NOT NULL),
ps AS (
  SELECT p.id, avg(CAST(s.sentiment_score_title AS DOUBLE)) AS post_sentiment
  FROM post_scores s JOIN forum_posts p ON p.uuid = s.post_uid GROUP BY p.id),
agg AS (SELECT submission_id, count(*) AS n_scored, avg(v) AS mean_comment_sentiment FROM cs GROUP BY submission_id)
SELECT agg.submission_id, n_scored, mean_comment_sentiment, ps.post_sentiment
FROM agg LEFT JOIN ps ON ps.id = agg.submission_id
"""
