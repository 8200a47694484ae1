"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import SPACES, ascii_lower, broadcast_if_small, kept


def line_keys(text: Column) -> Column:
    """One hash per line of ``text``; null for lines without a character besides ASCII white space."""

    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(SPACES))
        return F.when(bare != "", F.xxhash64(ascii_lower(bare)))

    return F.transform(F.split(text, "\n", -1), key)


def drop_common_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """``docs`` without the lines found in at least ``min_docs`` documents.

    Lines are the same if they agree after trimming ASCII white space and
    lower-casing A-Z. Every document counts a line once, however often it holds
    it; each row is a document of its own, repeated rows too. Lines that are
    blank never go. The other lines keep their order. Adds ``n_lines`` (before)
    and ``n_dropped``; columns of these names are replaced. Null text becomes
    the empty text, which is one line.

    Counts per hash combine before the shuffle. The common hashes are sent to the
    lines if they are few, so that a line found everywhere fills no single task.
    The positions to drop then come back to the documents in one join.
    """
    row = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("body"))
    row = row.select("row", "body", F.struct(F.col("row.doc_id").alias("id"), F.xxhash64("body").alias("text")).alias("key"))
    keyed = row.select("key", line_keys(F.col("body")).alias("keys"))
    common = (
        keyed.select(F.explode(F.array_distinct(F.array_compact("keys"))).alias("hash"))
        .groupBy("hash").count()
        .filter(F.col("count") >= min_docs)
        .select("hash")
    )
    dropped = (
        keyed.select("key", F.posexplode("keys").alias("position", "hash"))
        .join(broadcast_if_small(kept(common)), "hash", "left_semi")
        .groupBy(F.col("key.id").alias("id"), F.col("key.text").alias("text_hash"))
        .agg(F.collect_set("position").alias("gone"))
    )
    marked = row.join(
        dropped, row["key.id"].eqNullSafe(dropped["id"]) & (row["key.text"] == dropped["text_hash"]), "left"
    ).select("row", "body", F.coalesce("gone", F.array().cast("array<int>")).alias("gone"))

    def without(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
        return F.array_join(F.transform(stay, lambda i: lines[i]), "\n")

    # The one-element array holds the split lines, so that they are not split again for every line.
    rebuilt = F.transform(F.array(F.split("body", "\n", -1)), without)[0]
    added = {
        "text": F.when(F.size("gone") == 0, F.col("body")).otherwise(rebuilt),
        "n_lines": (F.regexp_count("body", F.lit("\n")) + 1).cast("long"),
        "n_dropped": F.size("gone").cast("long"),
    }
    same = [added.get(c, F.col("row")[c]).alias(c) for c in docs.columns]
    return marked.select(*same, *[v.alias(k) for k, v in added.items() if k not in docs.columns])
