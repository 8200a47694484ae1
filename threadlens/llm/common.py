"""Column builders and helpers that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.settings import ensure_checkpoint_dir

# ASCII white space, and words as runs of anything else.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
# Partitions that hold the bounded sample a model is fitted to.
FIT_PARTITIONS = 8
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the cluster's checkpoint folder.

    Later steps read the stored rows, so neither they nor a lost executor cause
    the work above to run again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model here learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def sample_by_hash(df: DataFrame, key: str, group: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each ``group``, the same ones on every run.

    Groups of at most ``rows`` rows stay whole. Larger ones keep the rows whose
    hashed ``key`` falls below the group's share.
    """
    shares = df.groupBy(F.col(group).alias("_group")).agg((F.lit(float(rows)) / F.count("*")).alias("_share"))
    place = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 20)) / float(1 << 20)
    return (
        df.join(broadcast_if_small(kept(shares)), F.col(group).eqNullSafe(F.col("_group")))
        .filter(place < F.col("_share"))
        .drop("_group", "_share")
    )


def broadcast_if_small(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """``df``, to be broadcast if it has at most ``rows`` rows; else Spark joins it by shuffling. Counts ``df``."""
    return F.broadcast(df) if df.count() <= rows else df
