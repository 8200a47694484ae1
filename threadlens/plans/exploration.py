"""Text exploration reports: cleaned text, words, word pairs and text lengths.

Titles, post bodies and comment bodies share every operator; only the source
table and column differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.text import clean_text, text_length
from threadlens.operators import words as W
from threadlens.plans import tables
from threadlens.settings import spread

# (table loader, text column, row id column) per text source.
_SOURCES = {
    "title": (tables.posts, "title", "uuid"),
    "selftext": (tables.posts, "selftext", "uuid"),
    "body": (tables.comments, "body", "uuid"),
}


def cleaned(spark: SparkSession, d: str, source: str) -> DataFrame:
    """(uuid, subreddit, api_timestamp, clean_text) over rows whose text is not null."""
    load, col, row_id = _SOURCES[source]
    df = load(spark, d).filter(F.col(col).isNotNull()).select(row_id, "subreddit", "api_timestamp", col)
    return spread(df).select(row_id, "subreddit", "api_timestamp", clean_text(col).alias("clean_text"))


def clean_title_text(spark: SparkSession, d: str) -> DataFrame:
    """Every stored post title normalised for scoring and word analyses."""
    return cleaned(spark, d, "title")


def top_title_words_raw(spark: SparkSession, d: str) -> DataFrame:
    """Ten most frequent cleaned title tokens, stop words and the empty token included."""
    counts = W.token_counts(cleaned(spark, d, "title"), "clean_text")
    return W.top_k(counts, 10, "count", "word")


def top_selftext_words_raw(spark: SparkSession, d: str) -> DataFrame:
    """Ten most frequent cleaned post body tokens, stop words and the empty token included."""
    counts = W.token_counts(cleaned(spark, d, "selftext"), "clean_text")
    return W.top_k(counts, 10, "count", "word")


def _word_counts(spark: SparkSession, d: str, source: str) -> DataFrame:
    return W.word_counts(cleaned(spark, d, source), "clean_text", tables.stop_words(spark, d))


def title_word_counts(spark: SparkSession, d: str) -> DataFrame:
    """Every cleaned title word with its count, stop words and empty tokens removed."""
    return _word_counts(spark, d, "title")


def selftext_word_counts(spark: SparkSession, d: str) -> DataFrame:
    """Every cleaned post body word with its count, stop words and empty tokens removed."""
    return _word_counts(spark, d, "selftext")


def comment_word_counts(spark: SparkSession, d: str) -> DataFrame:
    """Every cleaned comment word with its count, stop words and empty tokens removed."""
    return _word_counts(spark, d, "body")


def top_title_words(spark: SparkSession, d: str) -> DataFrame:
    """Fifteen most frequent title words once stop words are removed."""
    return W.top_k(title_word_counts(spark, d), 15, "count", "word")


def top_selftext_words(spark: SparkSession, d: str) -> DataFrame:
    """Fifteen most frequent post body words once stop words are removed."""
    return W.top_k(selftext_word_counts(spark, d), 15, "count", "word")


def _bigram_counts(spark: SparkSession, d: str, source: str) -> DataFrame:
    return W.bigram_counts(cleaned(spark, d, source), "clean_text", tables.stop_words(spark, d), "uuid")


def title_bigram_counts(spark: SparkSession, d: str) -> DataFrame:
    """Every word pair of cleaned titles after stop-word removal, with its count."""
    return _bigram_counts(spark, d, "title")


def selftext_bigram_counts(spark: SparkSession, d: str) -> DataFrame:
    """Every word pair of cleaned post bodies after stop-word removal, with its count."""
    return _bigram_counts(spark, d, "selftext")


def comment_bigram_counts(spark: SparkSession, d: str) -> DataFrame:
    """Every word pair of cleaned comment bodies after stop-word removal, with its count."""
    return _bigram_counts(spark, d, "body")


def trigram_counts(spark: SparkSession, d: str) -> DataFrame:
    """Every run of three words in titles, post bodies and comments after stop-word removal, with its count per source."""
    stop, out = tables.stop_words(spark, d), None
    for source, column in (("title", "title"), ("selftext", "selftext"), ("comment", "body")):
        found = W.bigram_counts(cleaned(spark, d, column), "clean_text", stop, "uuid", n=3)
        found = found.select(F.lit(source).alias("source"), F.col("bigram").alias("trigram"), "count")
        out = found if out is None else out.union(found)
    return out


def top_comment_words(spark: SparkSession, d: str) -> DataFrame:
    """Fifteen most frequent comment words once stop words are removed."""
    return W.top_k(comment_word_counts(spark, d), 15, "count", "word")


def top_title_bigrams(spark: SparkSession, d: str) -> DataFrame:
    """Fifteen most frequent title word pairs."""
    return W.top_k(title_bigram_counts(spark, d), 15, "count", "bigram")


def top_selftext_bigrams(spark: SparkSession, d: str) -> DataFrame:
    """Fifteen most frequent post body word pairs."""
    return W.top_k(selftext_bigram_counts(spark, d), 15, "count", "bigram")


def top_comment_bigrams(spark: SparkSession, d: str) -> DataFrame:
    """Fifteen most frequent comment word pairs."""
    return W.top_k(_bigram_counts(spark, d, "body"), 15, "count", "bigram")


def _length_histogram(spark: SparkSession, d: str, source: str) -> DataFrame:
    lengths = cleaned(spark, d, source).select(text_length("clean_text").alias("L"))
    return W.length_histogram(lengths, "L", 20)


def title_length_histogram(spark: SparkSession, d: str) -> DataFrame:
    """Cleaned title lengths in twenty equal-width bins."""
    return _length_histogram(spark, d, "title")


def selftext_length_histogram(spark: SparkSession, d: str) -> DataFrame:
    """Cleaned post body lengths in twenty equal-width bins."""
    return _length_histogram(spark, d, "selftext")


def comment_length_histogram(spark: SparkSession, d: str) -> DataFrame:
    """Cleaned comment body lengths in twenty equal-width bins."""
    return _length_histogram(spark, d, "body")


def top_words_by_subreddit(spark: SparkSession, d: str) -> DataFrame:
    """Fifteen most frequent title words of each community, stop words removed."""
    from threadlens.functions.text import split_spaces

    c = cleaned(spark, d, "title")
    tokens = c.select("subreddit", F.explode(split_spaces("clean_text")).alias("word")).filter(
        F.col("word") != ""
    )
    counts = tokens.groupBy("subreddit", "word").count()
    stop = tables.stop_words(spark, d).select("word")
    counts = counts.join(stop, "word", "left_anti")
    return W.top_k_per_group(counts, "subreddit", 15, "count", "word")
