"""Near-duplicate documents by SimHash: fingerprints, links within a few bits, and their groups."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import kept
from threadlens.llm.components import connected_components

# The lower bit of every two-bit segment.
ODD_BITS = 0x5555555555555555
# Cells with more fingerprints than this are searched one by one, smaller ones all at once.
SMALL_CELL = 32
# Bands beyond the greatest distance; so many bands must agree for two fingerprints to meet in a cell.
SPARE_BANDS = 3


def simhash(text: Column, shingle: int = 4) -> Column:
    """64-bit SimHash of ``text`` as a signed long.

    Words are runs without ASCII white space, A-Z lower-cased. Every run of
    ``shingle`` words, repeats included, is hashed with XXH64 (seed 42); a text
    with fewer words is one shingle. A bit is set if it is set in more than half
    the hashes. Null and texts without words give 0.
    """

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array((fingerprint_of(t.as_py() or "", shingle) for t in texts), pa.int64())

    return hashed(text)


def fingerprint_of(text: str, shingle: int) -> int:
    from xxhash import xxh64_digest

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    hashes = b"".join(xxh64_digest(joined[a : b - 1], 42) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :]))
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    # A block of shingles at a time: unpacked bits take eight times the room.
    counts = sum(np.unpackbits(rows[i : i + 65536], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, len(rows), 65536))
    return int.from_bytes(np.packbits(counts * 2 > len(rows)).tobytes(), "big", signed=True)


def segment_counts(prints: Column) -> Column:
    """Bit counts of the 32 two-bit segments, each count written in unary in its segment's place.

    The Manhattan distance of two count vectors is then the number of bits in
    which these values differ. It is never above the fingerprints' distance.
    """
    low, high = F.lit(ODD_BITS), F.lit(~ODD_BITS)
    either = prints.bitwiseOR(F.shiftrightunsigned(prints, 1)).bitwiseAND(low)
    both = prints.bitwiseAND(F.shiftleft(prints, 1)).bitwiseAND(high)
    return either.bitwiseOR(both)


def grid_cells(counts: Column, distance: int) -> Column:
    """The grid cells of a count vector, as an array of hashes.

    The segments fall into ``distance`` + 3 bands. Vectors within ``distance``
    of each other differ in at most ``distance`` bands, so they agree in three
    whole bands at least: there is one cell for every choice of three.
    """
    edges = np.linspace(0, 32, distance + SPARE_BANDS + 1).round().astype(int)
    bands = [((1 << 2 * int(b)) - 1) ^ ((1 << 2 * int(a)) - 1) for a, b in zip(edges, edges[1:])]
    cells = []
    for i, chosen in enumerate(combinations(bands, SPARE_BANDS)):
        mask = sum(chosen)
        cells.append(F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))))
    return F.array(*cells)


def near_in_cells(cells: np.ndarray, prints: np.ndarray, counts: np.ndarray, distance: int) -> np.ndarray:
    """Links that connect all fingerprints of a cell within ``distance`` bits, directly or in steps.

    Cells come sorted. Small ones give every close pair. A large one is walked:
    each fingerprint reached looks only at those not reached yet, so a dense
    group of n gives n - 1 links rather than all its pairs.
    """

    def near(a, b, x, y):
        # Unsigned, because NumPy counts the bits of a negative number's absolute value.
        close = np.bitwise_count((x ^ y).view(np.uint64)) <= distance
        close[close] = np.bitwise_count((a ^ b)[close].view(np.uint64)) <= distance
        return close

    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    lengths = np.diff(np.r_[starts, len(cells)])
    found = []
    small = np.repeat(lengths <= SMALL_CELL, lengths)
    c, p, q = cells[small], prints[small], counts[small]
    for lag in range(1, int(lengths[lengths <= SMALL_CELL].max(initial=0))):
        at = np.flatnonzero(c[lag:] == c[:-lag])
        at = at[near(p[at], p[at + lag], q[at], q[at + lag])]
        found.append(np.stack([p[at], p[at + lag]], 1))
    for start, length in zip(starts[lengths > SMALL_CELL], lengths[lengths > SMALL_CELL]):
        rest, q = prints[start : start + length], counts[start : start + length]
        reached: list = []
        while len(rest):
            if not reached:
                reached, rest, q = [(rest[0], q[0])], rest[1:], q[1:]
            one, its = reached.pop()
            close = near(rest, one, q, its)
            if close.any():
                found.append(np.stack([np.full(close.sum(), one), rest[close]], 1))
                reached += zip(rest[close], q[close])
                rest, q = rest[~close], q[~close]
    return np.concatenate(found) if found else np.zeros((0, 2), np.int64)


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``(a, b)`` between the distinct values of ``prints(print)`` at most ``distance`` bits apart.

    Fingerprints that are connected within ``distance`` are connected by these
    links, though a dense group lacks most of its pairs. Each fingerprint goes to
    every grid cell it belongs to; tasks read whole cells, in order.
    """
    rows = prints.select("print", segment_counts(F.col("print")).alias("counts"))
    rows = rows.select("print", "counts", F.explode(grid_cells(F.col("counts"), distance)).alias("cell"))
    rows = rows.select("cell", "print", "counts").repartition("cell").sortWithinPartitions("cell")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(block: np.ndarray) -> pa.RecordBatch:
            found = near_in_cells(*block, distance)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

        for batch in batches:
            block = np.stack([column.to_numpy() for column in batch.columns])
            if not block.shape[1]:
                continue
            # The last cell may go on in the next batch.
            last = np.searchsorted(block[0], block[0, -1])
            if held and (last or held[-1][0, -1] != block[0, 0]):
                first = np.searchsorted(block[0], held[-1][0, -1], "right") if held[-1][0, -1] == block[0, 0] else 0
                yield links(np.concatenate([*held, block[:, :first]], 1))
                held, block, last = [], block[:, first:], last - first
            if last > 0:
                yield links(block[:, :last])
            held.append(block[:, max(last, 0) :])
        if held:
            yield links(np.concatenate(held, 1))

    return rows.mapInArrow(search, "a long, b long").distinct()


def least_of_groups(rows: DataFrame, distance: int) -> DataFrame:
    """``(of, least)`` for every fingerprint of ``rows(print, mark)``; ``least`` is the smallest ``mark`` in its group."""
    prints = rows.groupBy("print").agg(F.min("mark").alias("first"))
    groups = connected_components(near_links(prints, distance))
    joined = prints.join(groups, F.col("print") == F.col("node"), "left")
    joined = kept(joined.select("print", "first", F.coalesce("root", "print").alias("root")))
    least = joined.groupBy("root").agg(F.min("first").alias("least"))
    return joined.join(least, "root").select(F.col("print").alias("of"), "least")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose SimHashes differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links reach (null only if
    all ids there are null). Equal fingerprints count once in the search, so
    thousands of copies cost as much as one. Texts without words share the
    fingerprint zero and are linked like any others.
    """
    rows = kept(docs.select("doc_id", simhash(F.col("text"), shingle).alias("print")))
    least = least_of_groups(rows.select("print", F.col("doc_id").alias("mark")), distance)
    return rows.join(least, F.col("print") == F.col("of")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("least").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest ``doc_id``, nulls last.

    Columns stay as they are. A repeated row stays once. Rows that share an id
    but not a text are told apart by the text's hash.
    """
    key = {"id": F.coalesce("doc_id", F.lit(0)), "text_key": F.xxhash64("doc_id", "text")}
    named = [column.alias(name) for name, column in key.items()]
    mark = F.struct(F.col("doc_id").isNull().alias("unnamed"), *named)
    rows = kept(docs.select(simhash(F.col("text"), shingle).alias("print"), mark.alias("mark")))
    stay = least_of_groups(rows, distance).select("least.id", "least.text_key").distinct()
    found = docs.select(F.struct("*").alias("row"), *named).join(stay, list(key), "left_semi")
    return found.dropDuplicates(list(key)).select("row.*")
