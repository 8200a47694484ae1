"""Token counts of whole texts from the counts of their distinct pre-tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.pieces import distinct_pieces, in_slices, merged, sums_between, text_bytes

SPACE, MARK = 32, "▁".encode()
# Pre-tokens whose counts a task remembers, text bytes cut at a time, and pre-tokens encoded in one call.
REMEMBERED, SLICE, AT_ONCE = 300_000, 4 << 20, 10_000


def word_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text bytes without the single spaces between words, with the cuts left there and the texts' offsets.

    A space with a neighbouring space, or at either end of a text, stays and
    makes no cut. Nor does one beside U+2581, which the model reads as a space
    too: any character that starts or ends with the same byte is left uncut.
    """
    data, offsets = text_bytes(texts)
    space = data == SPACE
    single = np.zeros(len(data), bool)
    single[1:-1] = space[1:-1] & ~space[:-2] & ~space[2:] & (data[:-2] != MARK[-1]) & (data[2:] != MARK[0])
    ends = offsets[1:-1]
    single[ends[ends < len(data)]] = False
    single[ends[ends > 0] - 1] = False
    removed = np.concatenate([[0], np.cumsum(single)])
    offsets = offsets - removed[offsets]
    spots = np.flatnonzero(single)
    cuts = merged(spots - np.arange(len(spots)), offsets)
    return data[~single], cuts, offsets


def token_count(text: Column, model: bytes) -> Column:
    """Number of tokens of ``text`` under a sentencepiece model, given as the bytes of its file.

    No vocabulary entry runs over the start of a word, so words never share a
    token. The rows are cut into words a few megabytes at a time; every distinct word is encoded
    once, joined to the documents by its code, and the counts are summed. Token
    ids are never kept. A model with entries that do run over a word's start
    gets whole texts instead. Null counts as an empty text, which has 0 tokens.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from sentencepiece import SentencePieceProcessor

        encoder = SentencePieceProcessor(model_proto=model)
        by_word = not any("▁" in encoder.id_to_piece(i).lstrip("▁") for i in range(encoder.vocab_size()))
        known: dict[str, int] = {}
        for texts in batches:
            if not by_word:
                yield pa.array([len(encoder.encode(t or "")) for t in texts.to_pylist()], pa.int64())
                continue
            counted = []
            for part in in_slices(texts, SLICE):
                data, cuts, offsets = word_pieces(part)
                words, codes = distinct_pieces(data, cuts)
                new = [w for w in words if w not in known]
                for at in range(0, len(new), AT_ONCE):
                    some = new[at : at + AT_ONCE]
                    known.update(zip(some, map(len, encoder.encode(some, num_threads=1))))
                counts = np.fromiter((known[w] for w in words), np.int64, len(words))
                counted.append(sums_between(counts[codes], cuts, offsets))
                if len(known) > REMEMBERED:
                    known.clear()
            yield pa.array(np.concatenate(counted) if counted else [], pa.int64())

    return count(text)


def token_counts(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, UTF-8 length, tokens, and whether they exceed ``limit``.

    Null texts count as empty. Repeated rows each get their own row; other
    columns of ``docs`` are not read.
    """
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), model).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
