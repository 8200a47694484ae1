"""Benchmark passages in documents, found by SimHash of item-sized windows and verified on their shingles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import broadcast_if_small, kept

NOT_WORD = r"[^\p{L}\p{M}\p{N}]+"
# A character, with its marks, of the scripts that put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]\p{M}*"


def shingle_hashes(text: Column, shingle: int) -> Column:
    """Hashes of every run of ``shingle`` words, in order. Case, punctuation and spacing do not count.

    A text with fewer words has one hash, of them all, which only an equal text
    shares. In scripts written without spaces every character is a word.
    """
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $0 ")
    words = F.filter(F.split(spaced, NOT_WORD), lambda w: w != "")

    def runs(hashes: Column) -> Column:
        at = F.when(F.size(hashes) >= shingle, F.sequence(F.lit(0), F.size(hashes) - shingle))
        whole = F.when(F.size(hashes) > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<bigint>"))
        return F.coalesce(F.transform(at, lambda i: F.xxhash64(*[hashes[i + k] for k in range(shingle)])), whole)

    # The one-element array holds the word hashes, so that each run does not split the text again.
    return F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), runs)[0]


def fingerprints(counts: DataFrame, *keys: str) -> DataFrame:
    """SimHash and number of shingles for each of ``keys``, from ``(keys, shingle, weight)`` rows."""
    bits = [F.sum(F.when(F.shiftright("shingle", b).bitwiseAND(F.lit(1)) == 1, F.col("weight")).otherwise(0)).alias(f"bit{b}") for b in range(64)]
    summed = counts.groupBy(*keys).agg(F.sum("weight").alias("total"), *bits)
    ones = [F.when(F.col(f"bit{b}") * 2 > F.col("total"), F.shiftleft(F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long")) for b in range(64)]
    return summed.select(*keys, "total", reduce(Column.bitwiseOR, ones).alias("print"))


def with_blocks(prints: DataFrame, radius: int) -> DataFrame:
    """One row for each of ``radius`` + 1 blocks of bits. Fingerprints within ``radius`` agree in one block at least."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    blocks = [
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("print", a).bitwiseAND(F.lit((1 << b - a) - 1)).alias("value"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ]
    return prints.select("*", F.explode(F.array(*blocks)).alias("at")).select("*", "at.block", "at.value").drop("at")


def fullest_run(places: Column, size: Column, similarity: float) -> Column:
    """Array with the start of the run of ``size`` shingles that holds most of ``places``; empty if none can reach ``similarity``.

    ``places`` are those of the shingles that a text shares with an item, in any
    order. Moving a run's start to the first of them that it holds loses none, so
    only runs that start at one of them are looked at.
    """
    least = F.ceil(size * (2 * similarity / (1 + similarity)) - 1e-9).cast("int")

    def best(at: Column) -> Column:
        firsts = F.when(F.size(at) >= least, F.sequence(F.lit(0), F.size(at) - least))
        full = F.filter(firsts, lambda i: at[i + least - 1] - at[i] < size)
        held = F.transform(full, lambda i: F.struct(F.size(F.filter(F.slice(at, i + 1, size), lambda x: x - at[i] < size)).alias("held"), (-at[i]).alias("start")))
        return F.when(F.size(held) > 0, F.array(-F.array_max(held)["start"])).otherwise(F.array().cast("array<int>"))

    return F.transform(F.array(F.sort_array(places)), best)[0]


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, shingle: int = 5, similarity: float = 0.8, radius: int = 20
) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``similarity``, ``start`` and ``text_key``.

    A match is a run of words as long as the item whose shingles of ``shingle``
    words, weighted by how often each occurs, have a Jaccard similarity of at
    least ``similarity`` with the item's. There is one row for each document and
    item, with the best run; ``start`` is its first word. ``text_key`` is the
    hash of the text, by which documents without an id can be told.

    A run that shares no shingle with an item cannot match it, so runs are placed
    where a shingle lines up with an item's, and where a text holds most of the
    item's shingles in whatever order, and meet those items alone. Their fingerprints are compared by multi-index blocks, which find every
    pair within ``radius`` bits, and the exact similarity decides. A pair at 0.8
    differs by ten bits on average, and beyond twenty about once in 5,000.
    That holds for distinct shingles only: a repeated one pulls many bits its
    way. If the run or the item repeats a shingle, the exact similarity is
    therefore taken of every pair that shares one.

    Items shorter than one shingle match only documents that hold nothing else,
    as ordinary prose holds them. Null and empty texts hold nothing. Equal texts
    are searched once.
    """
    items = benchmark.select("item_id", shingle_hashes(F.col("text"), shingle).alias("own")).filter(F.size("own") > 0)
    items = kept(items.select("item_id", F.size("own").alias("size"), F.posexplode("own").alias("offset", "shingle")))
    texts = docs.filter("text IS NOT NULL").select(F.xxhash64("text").alias("text_key"), "text")

    # Where runs may start: a document's shingle at some place, less its place in the item; and the run that holds most of the item.
    index = broadcast_if_small(items.select("shingle", "size", "offset", "item_id"), 1_000_000)
    lined_up = F.greatest(F.col("place") - F.col("offset"), F.lit(0))
    places = (
        texts.select("text_key", F.posexplode(shingle_hashes(F.col("text"), shingle)).alias("place", "shingle"))
        .join(index, "shingle")
        .groupBy("text_key", "size", "item_id").agg(F.collect_set(lined_up).alias("lined_up"), F.collect_set("place").alias("held"))
        .withColumn("fullest", fullest_run(F.col("held"), F.col("size"), similarity))
        .select("text_key", "size", F.explode(F.array_union("lined_up", "fullest")).alias("start"), "item_id")
    )
    places = kept(places)
    # The few texts with such a place are picked by their keys, so the others are not shuffled.
    found = kept(places.groupBy("text_key").agg(F.collect_set(F.struct("size", "start")).alias("runs")))
    few = broadcast_if_small(found.select("text_key"), 1_000_000)
    runs = (
        texts.join(few, "text_key", "left_semi").join(found, "text_key")
        .select("text_key", "runs", shingle_hashes(F.col("text"), shingle).alias("all"))
        .select("text_key", "all", F.explode("runs").alias("run"))
        .select("text_key", "run.size", "run.start", F.slice("all", F.col("run.start") + 1, F.col("run.size")).alias("own"))
        .groupBy("text_key", "size", "start").agg(F.first("own").alias("own"))
        .select("text_key", "size", "start", "own", F.size("own").alias("total"), (F.size(F.array_distinct("own")) < F.size("own")).alias("repeats"))
    )
    window = ["text_key", "size", "start"]
    of_run = [*window, "total", "repeats"]
    in_runs = kept(runs.select(*of_run, F.explode("own").alias("shingle")).groupBy(*of_run, "shingle").agg(F.count("*").alias("weight")))
    in_items = items.groupBy("item_id", "size", "shingle").agg(F.count("*").alias("weight"))
    repeating = in_items.groupBy("item_id", "size").agg((F.max("weight") > 1).alias("item_repeats"))
    in_items = kept(in_items.join(repeating, ["item_id", "size"]))

    of_items = with_blocks(fingerprints(in_items.filter("NOT item_repeats"), "item_id", "size"), radius)
    near = (
        with_blocks(fingerprints(in_runs.filter("NOT repeats"), *window).join(places, window), radius)
        .join(of_items.withColumnsRenamed({"print": "item_print", "total": "item_total"}), ["item_id", "size", "block", "value"])
        .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
        .select(*window, "item_id", "total", "item_total")
    )
    sharing = (
        in_runs.select(*of_run, "shingle")
        .join(broadcast_if_small(in_items.select("item_id", "size", "shingle", "item_repeats"), 1_000_000), ["size", "shingle"])
        .filter("repeats OR item_repeats")
        .select(*window, "item_id", "total", F.col("size").alias("item_total"))
    )
    shared = (
        near.union(sharing).distinct().join(in_runs.select(*window, "shingle", "weight"), window)
        .join(in_items.select("item_id", "shingle", F.col("weight").alias("item_weight")), ["item_id", "shingle"])
        .groupBy(*window, "item_id", "total", "item_total").agg(F.sum(F.least("weight", "item_weight")).alias("both"))
        .withColumn("similarity", F.col("both") / (F.col("total") + F.col("item_total") - F.col("both")))
        .filter(F.col("similarity") >= similarity)
    )
    best = shared.groupBy("text_key", "item_id").agg(F.max(F.struct("similarity", -F.col("start"))).alias("best"))
    named = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    return named.join(best, "text_key").select(
        "doc_id", "item_id", F.col("best.similarity").alias("similarity"), (-F.col("best.col2")).alias("start"), "text_key"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, columns unchanged."""
    found = benchmark_matches(docs, benchmark).select("text_key").distinct()
    key = F.xxhash64("text")
    return docs.join(found, F.col("text").isNotNull() & (key == found["text_key"]), "left_anti")
