"""Alignment of two tokenizers over a corpus: which of their tokens stand for the same text, and in how many documents.

Texts are cut into chunks. A chunk aligns each distinct word once and writes the
id pairs that it found, with the number of documents that hold each, as sorted
compressed runs, one per bucket of left ids. Tasks merge the runs of a bucket,
a few hundred at a time, into one table of corpus-wide counts. The counts go
back to each run in the run's own order, and from there to the chunk's documents.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import kept
from threadlens.llm.pieces import distinct_pieces, in_slices, merged, sums_between, text_bytes
from threadlens.llm.token_files import AT_ONCE, MAY_END_SPACE, PieceEncoder

SPACE, SPACE_MARK = 32, "▁"
# Text bytes that are aligned together, parts that the left ids are dealt to, and runs merged at once.
CHUNK, BUCKETS, FAN_IN = 12 << 20, 64, 200
# Records of a run that are compressed together.
BLOCK = 1 << 16
# A pair's code: bucket, left id and right id, so that sorted pairs are grouped by bucket and then by left id.
ID_BITS = 24
RECORD = "chunk long, bucket int, run array<binary>"
DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
RESULT = f"{DOCUMENT}, n_best long, count_sum long"


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start`` ... ``start + size - 1`` of every range, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


class Spelling:
    """The bytes that each token id of a vocabulary stands for."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        return self.flat[ranges(self.starts[ids], self.sizes[ids])]


def byte_level_tokens(tokenizer: bytes) -> list[bytes]:
    """Token bytes of a byte-level ``tokenizers`` file, whose vocabulary writes every byte as one visible character."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in visible)}
    vocabulary = json.loads(tokenizer)["model"]["vocab"]
    tokens = [b""] * (max(vocabulary.values(), default=-1) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return tokens


def piece_tokens(model) -> list[bytes]:
    """Token bytes of a sentencepiece model: its space mark is a space, and byte pieces are their byte."""
    pieces = map(model.id_to_piece, range(model.vocab_size()))
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(pieces)]


class Aligner:
    """Aligns words under two tokenizers, given as the bytes of their files."""

    def __init__(self, left: bytes, right: bytes):
        from sentencepiece import SentencePieceProcessor

        self.left, self.right = PieceEncoder(left), SentencePieceProcessor(model_proto=right)
        self.left.tokenizer.encode_special_tokens = True
        self.a, self.b = Spelling(byte_level_tokens(left)), Spelling(piece_tokens(self.right))
        # Words can be encoded alone if no entry runs over a word's start.
        self.by_word = not any(SPACE_MARK in self.right.id_to_piece(i).lstrip(SPACE_MARK) for i in range(self.right.vocab_size()))
        names = [[f"{i}{end}" for i in range(len(s.sizes)) for end in f",{last}"] for s, last in ((self.a, "|"), (self.b, ";"))]
        self.names = pa.array(names[0] + names[1], pa.large_string())

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where texts, each with a space before it, fall into words that both tokenizers encode on their own."""
        if not self.by_word or len(data) < 3:
            return merged(offsets[:0], offsets)
        space = data == SPACE
        # A space at the end of a text is followed by the next text's own, so it makes no cut.
        return merged(np.flatnonzero(space[1:-1] & ~MAY_END_SPACE[data[:-2]] & ~space[2:]) + 1, offsets)

    def ids(self, words: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Token ids of all words on end, and tokens per word, for both sides. Every word starts with a space."""
        left = self.left.encode(words)
        right = []
        for at in range(0, len(words), AT_ONCE):
            right += self.right.encode([w[1:] for w in words[at : at + AT_ONCE]], num_threads=1)
        sizes = [np.fromiter(map(len, side), np.int64, len(side)) for side in (left, right)]
        flat = np.frombuffer(b"".join(left), "<u4").astype(np.int64), np.fromiter(chain.from_iterable(right), np.int64, sizes[1].sum())
        return (flat[0], sizes[0] // 4), (flat[1], sizes[1])

    @staticmethod
    def spelled(ids: np.ndarray, counts: np.ndarray, spelling: Spelling, words: list[bytes]) -> np.ndarray:
        """Which words their tokens' bytes spell exactly."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        edges = np.concatenate([[0], np.cumsum(counts)])
        total = np.concatenate([[0], np.cumsum(spelling.sizes[ids])])[edges]
        good = np.diff(total) == sizes
        if not good.any():
            return good
        text = np.frombuffer(b"".join(w for w, g in zip(words, good) if g), np.uint8)
        wrong = np.flatnonzero(text != spelling.joined(ids[np.repeat(good, counts)]))
        good[np.flatnonzero(good)[np.unique(np.searchsorted(np.cumsum(sizes[good]), wrong, "right"))]] = False
        return good

    def align(self, words: list[str]) -> dict[str, np.ndarray | pa.Array]:
        """Per word: whether it can be aligned, its tokens, groups and links, and the groups written out; and the pairs linked."""
        (a, n_a), (b, n_b) = self.ids(words)
        raw = [w.encode() for w in words]
        good = self.spelled(a, n_a, self.a, raw) & self.spelled(b, n_b, self.b, raw)
        a, b = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)]
        n_a, n_b = n_a * good, n_b * good
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        size_a, size_b = np.bincount(group_a, minlength=len(shared)), np.bincount(group_b, minlength=len(shared))
        first_a, first_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
        word_ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)) * good)
        n_groups = np.diff(np.searchsorted(shared, word_ends, "right"), prepend=0)
        per_token = size_b[group_a]
        partners = ranges(first_b[group_a], per_token)
        left, right = np.repeat(a, per_token), b[partners]
        word_edges = np.concatenate([[0], np.cumsum(n_a)])
        n_links = np.diff(np.concatenate([[0], np.cumsum(per_token)])[word_edges])

        # Each token is written with the mark that follows it, left tokens of a group before its right ones.
        names = np.zeros(len(a) + len(b), np.int64)
        number = np.arange(len(a)), np.arange(len(b))
        names[number[0] + first_b[group_a]] = 2 * a + (number[0] == (first_a + size_a - 1)[group_a])
        names[number[1] + (first_a + size_a)[group_b]] = 2 * (b + len(self.a.sizes)) + (number[1] == (first_b + size_b - 1)[group_b])
        lists = pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_a + n_b)])), self.names.take(pa.array(names)))
        return {
            "good": good, "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups": pc.binary_join(lists, pa.scalar("", pa.large_string())),
            "pairs": ((left % BUCKETS) << 2 * ID_BITS) | (left << ID_BITS) | right,
        }


@lru_cache(maxsize=1)
def aligner(left: bytes, right: bytes) -> Aligner:
    """One aligner for all tasks that a Python worker runs in turn."""
    return Aligner(left, right)


def packed(*arrays: np.ndarray) -> bytes:
    """Arrays of 32- or 64-bit integers, compressed together."""
    import zstandard

    head = np.array([len(arrays), *[n for a in arrays for n in (len(a), a.itemsize)]], "<i8")
    return zstandard.ZstdCompressor(level=3).compress(b"".join([head.tobytes(), *[a.tobytes() for a in arrays]]))


def unpacked(data: bytes) -> list[np.ndarray]:
    import zstandard

    raw = zstandard.ZstdDecompressor().decompress(data)
    count = int(np.frombuffer(raw, "<i8", 1)[0])
    at, out = 8 + 16 * count, []
    for length, size in np.frombuffer(raw, "<i8", 2 * count, 8).reshape(-1, 2).tolist():
        out.append(np.frombuffer(raw, f"<i{size}", length, at))
        at += length * size
    return out


def packed_run(codes: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """A run of sorted pairs with their counts, in blocks that are read one at a time."""
    blocks = range(0, len(codes), BLOCK)
    return [packed(np.diff(codes[i : i + BLOCK], prepend=0), counts[i : i + BLOCK].astype(np.int64)) for i in blocks]


def merge(runs: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The runs as one, in order, with the counts of equal pairs added up.

    A heap holds the last pair of each run's current block. Up to the least of
    them no run can bring anything new, so that part is merged and leaves.
    """
    rest, blocks, heap = {}, [iter(run) for run in runs], []

    def read(i: int) -> None:
        block = next(blocks[i], None)
        if block is not None:
            steps, counts = unpacked(block)
            rest[i] = np.cumsum(steps), counts
            heapq.heappush(heap, (int(rest[i][0][-1]), i))

    for i in range(len(runs)):
        read(i)
    while heap:
        limit = heap[0][0]
        parts = []
        for i, (codes, counts) in rest.items():
            end = np.searchsorted(codes, limit, "right")
            parts.append((codes[:end], counts[:end]))
            rest[i] = codes[end:], counts[end:]
        codes, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        yield codes, np.bincount(place, np.concatenate([p[1] for p in parts]), len(codes)).astype(np.int64)
        while heap and heap[0][0] == limit:
            _, i = heapq.heappop(heap)
            del rest[i]
            read(i)


def chunk_records(doc_ids: pa.Array, texts: pa.Array, tools: Aligner) -> tuple[pa.Array, bytes, np.ndarray, np.ndarray]:
    """What one chunk writes: its documents, their words and links, and its pairs with the documents that hold each."""
    from hashlib import sha256

    kind = pa.large_string()
    spaced = pc.binary_join_element_wise(pa.scalar("", kind), texts.cast(kind), pa.scalar(" ", kind))
    data, offsets = text_bytes(pc.if_else(pc.equal(pc.binary_length(spaced), 1), pa.scalar(None, kind), spaced))
    cuts = tools.cuts(data, offsets)
    words, codes = distinct_pieces(data, cuts)
    found = tools.align(words)
    edges = np.searchsorted(cuts, offsets)
    whole = sums_between((~found["good"])[codes], cuts, offsets) == 0
    # The words of a document that can't be aligned count for nothing.
    used = np.repeat(whole, np.diff(edges))
    codes, edges = codes[used], np.concatenate([[0], np.cumsum(np.diff(edges) * whole)])

    def totals(values: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.concatenate([[0], np.cumsum(values[codes])])[edges]))

    written = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(edges), found["groups"].take(pa.array(codes))), pa.scalar("", kind))
    counts = {c: totals(found[c]) for c in ("n_a", "n_b", "n_groups", "n_links")}
    # The mark after a text's last token is left out.
    digests = [sha256(memoryview(w.as_buffer())[:-1]).hexdigest() if n else "" for w, n in zip(written, counts["n_a"].to_pylist())]
    documents = pa.StructArray.from_arrays([doc_ids.cast(pa.int64()), *counts.values(), pa.array(digests)], ["doc_id", *counts, "groups_sha256"])

    pairs, links = np.unique(found["pairs"], return_inverse=True)
    n_links = found["n_links"]
    first = np.cumsum(n_links) - n_links
    held = np.unique(np.repeat(np.arange(len(whole)), np.diff(edges)) * max(1, len(words)) + codes)
    doc, word = np.divmod(held, max(1, len(words)))
    each = np.unique(np.repeat(doc, n_links[word]) * max(1, len(pairs)) + links[ranges(first[word], n_links[word])])
    holders = np.bincount(each % max(1, len(pairs)), minlength=len(pairs))
    state = packed(codes.astype("<i4"), edges.astype("<i8"), links.astype("<i4"), n_links.astype("<i4"))
    return documents, state, pairs, holders


def aligned_chunks(docs: DataFrame, left: bytes, right: bytes) -> DataFrame:
    """Per chunk one row with its ``documents`` and ``words``, and one row per bucket with a ``run`` of its pairs."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools, chunk = aligner(left, right), TaskContext.get().partitionId() << 32
        kinds = pa.struct({f.split()[0]: pa.string() if f.endswith("string") else pa.int64() for f in DOCUMENT.split(", ")})
        schema = pa.schema({"chunk": pa.int64(), "bucket": pa.int32(), "run": pa.list_(pa.binary()), "documents": pa.list_(kinds), "words": pa.binary()})
        for batch in batches:
            at = 0
            for texts in in_slices(batch.column(1), CHUNK):
                documents, state, pairs, holders = chunk_records(batch.column(0).slice(at, len(texts)), texts, tools)
                at += len(texts)
                lists = pa.ListArray.from_arrays(pa.array([0, len(documents)], pa.int32()), documents.cast(kinds))
                empty = pa.nulls(1, pa.list_(pa.binary()))
                yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.nulls(1, pa.int32()), empty, lists, pa.array([state], pa.binary())], schema=schema)
                bounds = np.searchsorted(pairs >> 2 * ID_BITS, np.arange(BUCKETS + 1)).tolist()
                runs = [(b, packed_run(pairs[i:j], holders[i:j])) for b, (i, j) in enumerate(zip(bounds, bounds[1:])) if j > i]
                if runs:
                    columns = [pa.array([chunk] * len(runs)), pa.array([b for b, _ in runs], pa.int32()), pa.array([r for _, r in runs], pa.list_(pa.binary()))]
                    yield pa.RecordBatch.from_arrays([*columns, *[pa.nulls(len(runs), f.type) for f in list(schema)[3:]]], schema=schema)
                chunk += 1

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        write, f"{RECORD}, documents array<struct<{DOCUMENT.replace(' ', ':').replace(',:', ',')}>>, words binary"
    )


def merged_table(runs: DataFrame, chunks: int) -> DataFrame:
    """Corpus-wide counts: one row ``(bucket, run)`` per bucket. Each round merges ``FAN_IN`` runs of a bucket in a task."""

    def merge_group(table: pa.Table) -> pa.Table:
        parts = list(merge(table.column("run").to_pylist()))
        run = packed_run(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
        return pa.table({"chunk": pa.array([table.column("slot")[0].as_py()], pa.int64()), "bucket": table.column("bucket")[:1], "run": pa.array([run], pa.list_(pa.binary()))})

    slots = chunks
    while True:
        slots = ceil(slots / FAN_IN)
        dealt = runs.withColumn("slot", F.pmod(F.xxhash64("chunk"), F.lit(max(1, slots))))
        runs = kept(dealt.groupBy("bucket", "slot").applyInArrow(merge_group, RECORD))
        if slots <= 1:
            return runs.select("bucket", "run")


def answered(runs: DataFrame, table: DataFrame, chunks: int) -> DataFrame:
    """For every run, in its order, the corpus-wide count of each pair, and whether it is its left id's highest."""
    slots = max(1, ceil(chunks / FAN_IN))

    def answer(own: pa.Table, whole: pa.Table) -> pa.Table:
        def read(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            blocks = [unpacked(b) for b in run]
            return np.concatenate([np.cumsum(b[0]) for b in blocks]), np.concatenate([b[1] for b in blocks])

        codes, counts = read(whole.column("run")[0].as_py())
        # Pairs of one left id stand together.
        starts = np.flatnonzero(np.diff(codes >> ID_BITS, prepend=-1))
        best = counts == np.repeat(np.maximum.reduceat(counts, starts), np.diff(np.append(starts, len(codes))))
        out = []
        for run in own.column("run"):
            at = np.searchsorted(codes, read(run.as_py())[0])
            out.append(packed(counts[at], best[at].astype("<i4")))
        return pa.table({"chunk": own.column("chunk"), "bucket": own.column("bucket"), "counts": pa.array(out, pa.binary())})

    dealt = runs.withColumn("slot", F.pmod(F.xxhash64("chunk"), F.lit(slots)).cast("int"))
    tables = table.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    return dealt.groupBy("bucket", "slot").cogroup(tables.groupBy("bucket", "slot")).applyInArrow(
        lambda own, whole: answer(own, whole) if own.num_rows else own.select(["chunk", "bucket"]).append_column("counts", pa.array([], pa.binary())),
        "chunk long, bucket int, counts binary",
    )


def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each chunk with the counts of their links added up."""
    for batch in batches:
        for documents, words, answers in zip(*(batch.column(i) for i in range(3))):
            codes, edges, links, n_links = unpacked(words.as_py())
            parts = [unpacked(a["counts"]) for a in answers.as_py() or []]
            word_edges = np.concatenate([[0], np.cumsum(n_links, dtype=np.int64)])
            sums = []
            for side in (1, 0):
                per_pair = np.concatenate([p[side] for p in parts]).astype(np.int64) if parts else np.zeros(0, np.int64)
                per_word = np.diff(np.concatenate([[0], np.cumsum(per_pair[links])])[word_edges])
                sums.append(pa.array(np.diff(np.concatenate([[0], np.cumsum(per_word[codes])])[edges])))
            rows = documents.values
            columns = [rows.field(i) for i in range(rows.type.num_fields)]
            yield pa.RecordBatch.from_arrays([*columns, *sums], [*[f.name for f in rows.type], "n_best", "count_sum"])


def align_tokenizers(docs: DataFrame, left: bytes, right: bytes) -> DataFrame:
    """How the tokens of two tokenizers line up in every row of ``docs``.

    ``left`` is the content of a byte-level ``tokenizers`` file, ``right`` that
    of a sentencepiece model that adds a space before a text; the left one gets
    that space too. Where tokens of both end together, the text is cut into
    groups, and every left token of a group is linked to every right one. The
    count of an id pair is the number of rows that hold it linked.

    Returns ``doc_id``, the tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links``, a digest of the groups, ``n_best`` (links whose count is the
    highest of their left id, ties included) and ``count_sum`` over all links.
    Null and empty texts, and texts that either side does not spell exactly,
    have no tokens: zeros, and an empty digest. Repeated rows are rows of their own.
    """
    stored = kept(aligned_chunks(docs, left, right))
    chunks = stored.filter("bucket IS NULL").select("chunk", "documents", "words")
    runs = stored.filter("bucket IS NOT NULL").select("chunk", "bucket", "run")
    count = chunks.count()
    answers = answered(runs, merged_table(runs, count), count).groupBy("chunk").agg(
        F.sort_array(F.collect_list(F.struct("bucket", "counts"))).alias("answers")
    )
    return chunks.join(answers, "chunk", "left").select("documents", "words", "answers").mapInArrow(finished, RESULT)
