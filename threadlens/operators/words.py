"""Word, n-gram and length statistics over a cleaned-text column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.lookup import drop_listed
from threadlens.functions.text import pairs, split_spaces, split_whitespace


def token_counts(df: DataFrame, clean_col: str, out_col: str = "word") -> DataFrame:
    """(word, count) of every single-space token, the empty token included."""
    tokens = df.select(F.explode(split_spaces(clean_col)).alias(out_col))
    return tokens.groupBy(out_col).count()


def word_counts(df: DataFrame, clean_col: str, stop_words: DataFrame, out_col: str = "word") -> DataFrame:
    """(word, count) without empty tokens and listed stop words.

    Counting happens before the stop-word anti-join, so the join sees one row
    per distinct word instead of one per token; Spark broadcasts the stop list
    only when its measured size is under the broadcast threshold.
    """
    counted = token_counts(df, clean_col, out_col).filter(F.col(out_col) != "")
    stop = stop_words.select(F.col("word").alias(out_col))
    return counted.join(stop, out_col, "left_anti")


def without_stop_words(
    df: DataFrame, clean_col: str, stop_words: DataFrame, row_id: str, out_col: str
) -> DataFrame:
    """Add ``out_col``: the text with stop words removed (single-space split, rejoined)."""
    tmp = "_sw_tokens"
    out = df.withColumn(tmp, split_spaces(clean_col))
    out = drop_listed(out, row_id, tmp, stop_words, "word", "_sw_kept")
    return out.withColumn(out_col, F.array_join("_sw_kept", " ")).drop(tmp, "_sw_kept")


def bigram_counts(
    df: DataFrame, clean_col: str, stop_words: DataFrame, row_id: str, n: int = 2
) -> DataFrame:
    """(bigram, count): stop words removed first, so pairs bridge them.

    After removal the text is split on whitespace runs, empty tokens dropped,
    and every run of ``n`` tokens joined with one space.
    """
    kept = without_stop_words(df, clean_col, stop_words, row_id, "_kept")
    # The token array is its own column so the pairing lambda reads it, not
    # re-splits the text for every element.
    toks = kept.select(split_whitespace("_kept").alias("_toks"))
    grams = toks.select(F.explode(pairs(F.col("_toks"), n)).alias("bigram"))
    return grams.groupBy("bigram").count()


def top_k(df: DataFrame, k: int, count_col: str, term_col: str) -> DataFrame:
    """The ``k`` rows with the highest count, ties by term ascending (a top-k, not a sort)."""
    return df.orderBy(F.desc(count_col), F.asc(term_col)).limit(k)


def top_k_per_group(df: DataFrame, group_col: str, k: int, count_col: str, term_col: str) -> DataFrame:
    """Top ``k`` terms of each group with their rank.

    Spark plans ``row_number() <= k`` as a per-partition group limit before the
    shuffle, so each task forwards at most ``k`` rows per group.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(group_col).orderBy(F.desc(count_col), F.asc(term_col))
    ranked = df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(group_col, F.col("rank").cast("int").alias("rank"), term_col, count_col)


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row (broadcast equi-join on a constant)."""
    left = df.withColumn("_one", F.lit(1))
    right = F.broadcast(one_row.withColumn("_one", F.lit(1)))
    return left.join(right, "_one").drop("_one")


def length_histogram(lengths: DataFrame, length_col: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of ``length_col`` between its min and max.

    bucket = floor((L - lo) * bins / (hi - lo)) + 1, capped at ``bins``; all rows
    fall in bucket 1 when lo = hi. Lengths are first counted per distinct value,
    so the min/max and bucketing run over a table bounded by the longest text.
    """
    per_length = lengths.groupBy(F.col(length_col).alias("L")).count()
    bounds = per_length.agg(F.min("L").alias("lo"), F.max("L").alias("hi"))
    span = (F.col("hi") - F.col("lo")).cast("double")
    bucket = F.when(
        F.col("hi") == F.col("lo"), F.lit(1)
    ).otherwise(
        F.least(F.floor((F.col("L") - F.col("lo")) * bins / span) + 1, F.lit(bins))
    ).cast("int")
    # bounds is one row, so broadcasting it is bounded whatever the data size.
    joined = attach_one_row(per_length, bounds).withColumn("bucket", bucket)
    out = joined.groupBy("bucket", "lo", "hi").agg(F.sum("count").alias("n"))
    return out.select(
        "bucket",
        (F.col("lo") + (F.col("bucket") - 1) * span / bins).alias("bucket_lo"),
        (F.col("lo") + F.col("bucket") * span / bins).alias("bucket_hi"),
        F.col("n").cast("long").alias("n"),
    )
