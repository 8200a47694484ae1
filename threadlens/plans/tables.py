"""Typed loaders for the stored tables and raw inputs of one table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens import schemas
from threadlens.settings import use_utc
from threadlens.sources.readers import keyed_table, read_archive, read_comment_listing, read_post_listing, read_table


def posts(spark: SparkSession, d: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, d, "forum_posts", schemas.POSTS)


def comments(spark: SparkSession, d: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, d, "forum_comments", schemas.COMMENTS)


def post_scores(spark: SparkSession, d: str) -> DataFrame:
    """The post score table; empty (declared schema) before the first scoring run."""
    use_utc(spark)
    return keyed_table(spark, d, "post_scores", "posts_sentiment_score")


def comment_scores(spark: SparkSession, d: str) -> DataFrame:
    """The comment score table; empty (declared schema) before the first scoring run."""
    use_utc(spark)
    return keyed_table(spark, d, "comment_scores", "comments_sentiment_score")


def communities(spark: SparkSession, d: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, d, "communities", schemas.COMMUNITIES)


def stop_words(spark: SparkSession, d: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, d, "stop_words", schemas.STOP_WORDS)


def lexicon(spark: SparkSession, d: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, d, "lexicon", schemas.LEXICON)


def post_listing(spark: SparkSession, d: str) -> DataFrame:
    use_utc(spark)
    return read_post_listing(spark, d)


def comment_listing(spark: SparkSession, d: str) -> DataFrame:
    use_utc(spark)
    return read_comment_listing(spark, d)


def post_archive(spark: SparkSession, d: str) -> DataFrame:
    use_utc(spark)
    return read_archive(spark, d)
