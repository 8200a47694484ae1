"""Token ids of documents in seekable zstandard files.

A file holds one independent frame per document: its ids as little-endian
unsigned 32-bit integers. Two skippable frames follow, which plain zstandard
readers pass over: the documents' ids, and the seek table of the public seekable
format (sizes of each frame and a checksum of its content). A reader opens the
end of the file first and then decompresses only the documents it wants.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.llm.pieces import distinct_pieces, in_slices, merged, text_bytes

DOC_IDS_FRAME = 0x184D2A50
SEEK_TABLE_FRAME = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
# Folder of the list of files, beside the files.
FILE_LIST = "files"
# Distinct pre-tokens encoded in one call; the library's result objects are large.
AT_ONCE = 10_000
# Text bytes that are cut and encoded together.
SLICE = 16 << 20
# Pre-tokens whose ids a Python worker keeps from task to task, about 80 MB.
REMEMBERED = 400_000

# Bytes that no pre-token of a byte-level vocabulary continues over, if they follow a byte that ends no white space.
BREAKS = np.isin(np.arange(256), [9, 10, 13, 32])
# ASCII white space, and the last bytes of all white-space characters beyond ASCII.
MAY_END_SPACE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])


class PieceEncoder:
    """A tokenizer that remembers the ids of the first ``REMEMBERED`` distinct pre-tokens it meets.

    Frequent ones are met early, so the rest are mostly rare.
    """

    def __init__(self, tokenizer: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.known: dict[str, bytes] = {}

    def encode(self, pieces: list[str]) -> list[bytes]:
        """The ids of each of ``pieces`` as little-endian unsigned 32-bit integers."""
        new, found = [p for p in pieces if p not in self.known], {}
        for at in range(0, len(new), AT_ONCE):
            some = new[at : at + AT_ONCE]
            ids = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            found.update((p, struct.pack(f"<{len(e.ids)}I", *e.ids)) for p, e in zip(some, ids))
        out = [self.known.get(p) or found.get(p, b"") for p in pieces]
        self.known.update(islice(found.items(), max(0, REMEMBERED - len(self.known))))
        return out


@lru_cache(maxsize=1)
def piece_encoder(tokenizer: bytes) -> PieceEncoder:
    """One encoder for all tasks that a Python worker runs in turn."""
    return PieceEncoder(tokenizer)


def encode_batch(texts: pa.Array, encoder: PieceEncoder, end_id: int) -> Iterator[np.ndarray]:
    """Token ids of each text, with ``end_id`` after them.

    The byte-level pattern never joins a word to white space after it, so texts
    are cut there, each distinct piece is encoded once, and the ids are put
    together again by the pieces' order.
    """
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(BREAKS[data[1:]] & ~MAY_END_SPACE[data[:-1]]) + 1
    cuts = merged(breaks, offsets)
    words, codes = distinct_pieces(data, cuts)
    ids = encoder.encode(words)
    lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat = np.frombuffer(b"".join(ids), "<u4")
    starts = np.cumsum(lengths) - lengths
    edges = np.searchsorted(cuts, offsets)
    for a, b in zip(edges, edges[1:]):
        own = codes[a:b]
        size = lengths[own]
        before = np.cumsum(size) - size
        at = np.repeat(starts[own] - before, size) + np.arange(size.sum())
        yield np.append(flat[at], np.uint32(end_id)).astype("<u4")


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, so that executors open the same one as Spark."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    full = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()
    return full.replace("file:/", "file:///", 1) if full.startswith("file:/") and not full.startswith("file://") else full


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: bytes, end_id: int = 0, order: list[Column] | None = None
) -> DataFrame:
    """Encode the texts of ``docs`` into files in ``folder``, ascending by the columns ``order`` or else ``doc_id`` (nulls first).

    ``tokenizer`` is the content of a byte-level ``tokenizers`` JSON file. Null
    texts count as empty and hold the end id only; repeated rows are written
    each. Returns the list of the files, one row each: ``part`` (their order),
    ``path``, ``n_docs`` and ``n_tokens``. The list is stored beside them, see
    ``listed_files``. A task that runs again writes a new file, and only files
    on the list belong to the output. Without ``order``, an
    id that many rows share still spreads over files, by a hash of the text.
    """
    target = qualified(docs.sparkSession, folder)
    place, keys = (F.struct(*order), ["place"]) if order else (F.xxhash64("text"), ["doc_id", "place"])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", place.alias("place"))
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyarrow.fs import FileSystem
        from xxhash import xxh64_intdigest

        encoder, packer = piece_encoder(tokenizer), zstandard.ZstdCompressor(level=3)
        store, base = FileSystem.from_uri(target)
        part = TaskContext.get().partitionId()
        path = f"{base}/part-{part:06d}-{uuid.uuid4().hex}.ids.zst"
        entries, names, nulls, tokens, out = [], [], [], 0, None
        for batch in batches:
            if batch.num_rows and out is None:
                store.create_dir(base, recursive=True)
                out = store.open_output_stream(path, compression=None)
            names.append(batch.column(0).fill_null(0).to_numpy())
            nulls.append(batch.column(0).is_null().to_numpy(zero_copy_only=False))
            parts = in_slices(batch.column(1), SLICE)
            for ids in chain.from_iterable(encode_batch(part, encoder, end_id) for part in parts):
                raw = ids.tobytes()
                frame = packer.compress(raw)
                out.write(frame)
                entries.append((len(frame), len(raw), xxh64_intdigest(raw) & 0xFFFFFFFF))
                tokens += len(ids)
        if out is not None:
            ids = np.concatenate(names).astype("<i8").tobytes() + np.packbits(np.concatenate(nulls)).tobytes()
            out.write(_skippable(DOC_IDS_FRAME, ids))
            table = np.array(entries, ENTRY).tobytes() + struct.pack("<IBI", len(entries), HAS_CHECKSUMS, SEEKABLE)
            out.write(_skippable(SEEK_TABLE_FRAME, table))
            out.close()
            row = {"part": [part], "path": [path], "n_docs": [len(entries)], "n_tokens": [tokens]}
            yield pa.RecordBatch.from_pydict(row)

    files = rows.mapInArrow(write, "part long, path string, n_docs long, n_tokens long")
    files.withColumn("store", F.lit(target)).write.parquet(f"{folder}/{FILE_LIST}")
    return listed_files(docs.sparkSession, folder)


def listed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files that belong to the corpus in ``folder``, for ``read_token_files``; others there are leftovers of failed tasks."""
    return spark.read.parquet(f"{folder}/{FILE_LIST}")


def read_frames(source, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """``(doc_id, start, ids)`` of the documents in an open file, in order; ``start`` counts the file's ids before.

    Only frames of ``wanted`` documents are read and decompressed (all if None).
    Raises ValueError if a frame does not match its checksum.
    """
    import zstandard
    from xxhash import xxh64_intdigest

    size = source.size()
    source.seek(size - 9)
    count, flags, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE or flags != HAS_CHECKSUMS:
        raise ValueError("not a seekable token file")
    table_at = size - 9 - count * ENTRY.itemsize
    source.seek(table_at)
    entries = np.frombuffer(source.read(count * ENTRY.itemsize), ENTRY)
    source.seek(table_at - 8 - count * 8 - (count + 7) // 8)
    names = np.frombuffer(source.read(count * 8), "<i8").tolist()
    nulls = np.unpackbits(np.frombuffer(source.read((count + 7) // 8), np.uint8), count=count).tolist()
    unpacker, at, start = zstandard.ZstdDecompressor(), 0, 0
    for name, null, (packed, length, checksum) in zip(names, nulls, entries.tolist()):
        doc_id = None if null else name
        if wanted is None or doc_id in wanted:
            source.seek(at)
            ids = unpacker.decompress(source.read(packed), max_output_size=length)
            if xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
                raise ValueError(f"checksum of document {doc_id} does not match")
            yield doc_id, start, ids
        at, start = at + packed, start + length // 4


def read_token_files(files: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents in the listed files: ``doc_id``, ``start`` (ids of all documents before) and ``ids`` (bytes)."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("first", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    # One file a task; the window has put the list into one partition.
    placed = placed.select("store", "path", "first", "part").repartitionByRange(max(1, files.rdd.getNumPartitions()), "part")
    wanted = None if doc_ids is None else set(doc_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        for batch in batches:
            for file in batch.to_pylist():
                store, _ = FileSystem.from_uri(file["store"])
                rows: list = []
                with store.open_input_file(file["path"]) as source:
                    for doc_id, start, ids in read_frames(source, wanted):
                        rows.append((doc_id, file["first"] + start, ids))
                        if len(rows) == 1000:
                            yield _batch(rows)
                            rows = []
                yield _batch(rows)

    return placed.mapInArrow(read, "doc_id long, start long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds.values())], list(kinds))
