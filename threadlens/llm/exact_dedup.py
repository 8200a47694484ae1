"""Exact deduplication of texts by polynomial fingerprints that combine from chunk to chunk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import SPACES, broadcast_if_small, kept

CHUNK = 4096
# Pairs of a prime below 2**31 and a base. One chunk's sum stays below 2**53, so float64 products are exact.
FIELDS = ((2147483647, 1000003), (2147483629, 69069), (2147483587, 40692))


def chunk_weights(chunk: int = CHUNK, fields=FIELDS) -> np.ndarray:
    """For each field, the powers base**(chunk-1) ... base**0."""
    out = np.ones((len(fields), chunk))
    for row, (prime, base) in zip(out, fields):
        power = 1
        for i in range(chunk - 1, -1, -1):
            row[i] = power
            power = power * base % prime
    return out.T.copy()


def combine(left: int, right: int, right_length: int, field: tuple[int, int]) -> int:
    """Fingerprint of two byte strings joined, from their fingerprints and the second one's length."""
    prime, base = field
    return (left * pow(base, right_length, prime) + right) % prime


def polynomial_fingerprint(data: bytes, weights: np.ndarray, fields=FIELDS) -> bytes:
    """Length and one polynomial value per field. Chunks are hashed together, then combined left to right."""
    chunk = len(weights)
    head = len(data) % chunk
    values = [0] * len(fields)
    if head:
        first = np.frombuffer(data, np.uint8, head).astype(np.float64) @ weights[chunk - head :]
        values = [int(v) % f[0] for v, f in zip(first, fields)]
    # A few hundred chunks at a time keep the float copies of a very long text small.
    for at in range(head, len(data), chunk * 256):
        block = np.frombuffer(data[at : at + chunk * 256], np.uint8).reshape(-1, chunk).astype(np.float64)
        for sums in block @ weights:
            values = [combine(v, int(s) % f[0], chunk, f) for v, s, f in zip(values, sums, fields)]
    return b"".join(v.to_bytes(4, "big") for v in [len(data), *values])


def fingerprint(text: Column, fields=FIELDS) -> Column:
    """Polynomial fingerprint of ``text`` in UTF-8 without ASCII white space."""

    @F.arrow_udf("binary")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = chunk_weights(CHUNK, fields)
        for texts in batches:
            bare = ((t.as_py() or "").encode().translate(None, SPACES.encode()) for t in texts)
            yield pa.array([polynomial_fingerprint(b, weights, fields) for b in bare], pa.binary())

    return hashed(text)


def exact_duplicates(docs: DataFrame, fields=FIELDS) -> DataFrame:
    """Which row of equal texts stays: one row per row of ``docs``.

    Texts are equal if they agree once all ASCII white space is deleted; null
    counts as empty. The row with the most characters stays, then the one with
    the smallest ``doc_id`` (nulls last); of rows that repeat both, one stays. Returns ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` of the text without white
    space.

    Texts with equal fingerprints are compared chunk by chunk: within a group,
    every chunk position must have one value only. Least and greatest values
    combine before the shuffle, so a huge group costs no more than a small one.
    A group that fails is told apart by its SHA-256 instead. The fingerprints
    found twice are sent to the texts if they are few, so that only texts with
    such a fingerprint are shuffled. So are the rows that stay; a text found once
    needs none.
    """
    bare = F.translate(F.coalesce("text", F.lit("")), SPACES, "")
    marked = docs.select("doc_id", "text", fingerprint(F.col("text"), fields).alias("print"))
    rows = kept(
        marked.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "print", F.sha2(bare, 256).alias("text_sha256"), F.coalesce(F.char_length("text"), F.lit(0)).alias("length")
        )
    )
    repeated = broadcast_if_small(kept(rows.groupBy("print").count().filter("count > 1").select("print")), 1_000_000)
    chunks = (
        marked.join(repeated, "print", "left_semi")
        .select("print", bare.alias("bare"))
        .select("print", "bare", F.explode(F.sequence(F.lit(0), (F.char_length("bare") / CHUNK).cast("int"))).alias("part"))
        .select("print", "part", F.substring("bare", F.col("part") * CHUNK + 1, F.lit(CHUNK)).alias("chunk"))
    )
    unlike = (
        chunks.groupBy("print", "part").agg(F.min("chunk").alias("least"), F.max("chunk").alias("most"))
        .filter("least != most").select("print", F.lit(True).alias("differs")).distinct()
    )
    grouped = rows.join(broadcast_if_small(kept(unlike)), "print", "left").withColumn("same", F.when(F.col("differs"), F.col("text_sha256")))
    best = grouped.groupBy("print", "same").agg(
        F.min(F.struct(-F.col("length"), F.col("doc_id").isNull(), "doc_id", "row")).alias("best"), F.count("*").alias("group_size")
    )
    # Where the groups are too many to broadcast, a key of its own shuffles both sides, which lets Spark split a huge group.
    group = F.concat("print", F.coalesce(F.encode("same", "UTF-8"), F.lit(b"")))
    best = broadcast_if_small(kept(best.filter("group_size > 1").select(group.alias("group"), "best", "group_size")))
    alone = F.col("group_size").isNull()
    return grouped.withColumn("group", group).join(best, "group", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("row") == F.col("best.row"))).alias("kept"),
        "text_sha256",
    )
