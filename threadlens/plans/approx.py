"""One-pass approximate reports for very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.text import split_spaces
from threadlens.plans import tables
from threadlens.plans.exploration import cleaned


def approx_score_quartiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate quartiles of post scores (rank error at most 1/10,000 of n)."""
    q = F.percentile_approx(F.col("score"), [0.25, 0.5, 0.75], 10_000)
    out = tables.posts(spark, d).agg(q.alias("_q"))
    return out.select(
        F.col("_q")[0].cast("int").alias("q25"),
        F.col("_q")[1].cast("int").alias("q50"),
        F.col("_q")[2].cast("int").alias("q75"),
    )


def approx_distinct_commenters(spark: SparkSession, d: str) -> DataFrame:
    """Approximate distinct commenting authors per community (HyperLogLog++, 1% rsd)."""
    c = tables.comments(spark, d).filter(F.col("author").isNotNull() & (F.col("author") != "[deleted]"))
    return c.groupBy("subreddit").agg(F.approx_count_distinct("author", 0.01).alias("authors_estimate"))


# Counters of the frequent-items sketch. With so many, a count is off by far less than a thousandth of all words.
TRACKED = 100_000


def approx_top_comment_words(spark: SparkSession, d: str) -> DataFrame:
    """Approximate fifteen most frequent comment words, stop words removed, by Spark's own frequent-items sketch."""
    words = cleaned(spark, d, "body").select(F.explode(split_spaces("clean_text")).alias("word"))
    words = words.filter(F.col("word") != "").join(
        tables.stop_words(spark, d).select("word"), "word", "left_anti"
    )
    top = words.agg(F.expr(f"approx_top_k(word, 15, {TRACKED})").alias("top")).select(F.inline("top"))
    return top.select(F.col("item").alias("word"), F.col("count").alias("count_estimate"))
