"""Words as topics: how they come and go from week to week, and how communities speak of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.text import clean_text, split_spaces
from threadlens.plans import tables
from threadlens.plans.exploration import cleaned
from threadlens.settings import spread

WEEK = 7


def distinct_words(clean: str) -> Column:
    """One row per distinct token of a cleaned text; the empty one and stop words are dropped after counting."""
    return F.explode(F.array_distinct(split_spaces(clean))).alias("word")


def counted_words(counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``counts``, one row per word and group, without the empty word and listed stop words."""
    return counts.filter("word != ''").join(stop_words.select("word"), "word", "left_anti")


def week_of(time: Column) -> Column:
    """The Monday on or before ``time``."""
    return F.to_date(F.date_trunc("week", time))


def word_weeks(texts: DataFrame, totals: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Share of each week's texts that hold a word, beside its share in the calendar week before.

    ``texts`` has ``api_timestamp`` and ``clean_text``; ``totals`` has one row per
    week with texts, ``(week_start, texts)``. A week's counts are carried to the
    following week in the same pass, so the texts are read and shuffled once.
    """
    held = texts.select(week_of(F.col("api_timestamp")).alias("week_start"), distinct_words("clean_text"))
    held = counted_words(held.groupBy("week_start", "word").agg(F.count("*").alias("n")), stop_words)
    none = F.lit(0).cast("long")
    both = F.array(
        F.struct("week_start", F.col("n").alias("now"), none.alias("before")),
        F.struct(F.date_add("week_start", WEEK).alias("week_start"), none.alias("now"), F.col("n").alias("before")),
    )
    pairs = held.select("word", F.explode(both).alias("w")).groupBy("w.week_start", "word")
    pairs = pairs.agg(F.sum("w.now").alias("n_texts"), F.sum("w.before").alias("before")).filter("n_texts > 0")
    earlier = totals.select(F.date_add("week_start", WEEK).alias("week_start"), F.col("texts").alias("texts_before"))
    weeks = totals.join(earlier, "week_start", "left")  # One row a week, whatever the number of texts.
    return pairs.join(F.broadcast(weeks), "week_start").select(
        "week_start", "word", "n_texts", (F.col("n_texts") / F.col("texts")).alias("share"),
        # Null if the week before has no texts at all, 0 if none of them holds the word.
        (F.col("before") / F.col("texts_before")).alias("previous_share"),
    )


def weekly_word_trends(spark: SparkSession, d: str) -> DataFrame:
    """Share of post titles and comments that hold a word, week by week."""
    texts = cleaned(spark, d, "title").unionByName(cleaned(spark, d, "body")).select("api_timestamp", "clean_text")
    times = tables.posts(spark, d).filter("title IS NOT NULL").select("api_timestamp").unionByName(
        tables.comments(spark, d).filter("body IS NOT NULL").select("api_timestamp")
    )
    totals = times.groupBy(week_of(F.col("api_timestamp")).alias("week_start")).agg(F.count("*").alias("texts"))
    return word_weeks(texts, totals, tables.stop_words(spark, d))


def word_sentiment(comments: DataFrame, scores: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Per community and word, the scored comments that hold the word and the mean of their scores.

    Comments meet their scores before the costly cleaning, which unscored ones are spared.
    """
    own = scores.select(F.col("comment_uid").alias("uuid"), F.col("sentiment_score_title").cast("double").alias("score"))
    scored = spread(comments.filter("body IS NOT NULL").select("uuid", "subreddit", "body").join(own, "uuid"))
    words = scored.select("subreddit", "score", clean_text("body").alias("clean")).select("subreddit", "score", distinct_words("clean"))
    means = words.groupBy("subreddit", "word").agg(F.count("*").alias("n_comments"), F.avg("score").alias("mean_sentiment"))
    return counted_words(means, stop_words).select("subreddit", "word", "n_comments", "mean_sentiment")


def comment_word_sentiment(spark: SparkSession, d: str) -> DataFrame:
    """Mean stored sentiment of each community's comments by the words they use."""
    return word_sentiment(tables.comments(spark, d), tables.comment_scores(spark, d), tables.stop_words(spark, d))
