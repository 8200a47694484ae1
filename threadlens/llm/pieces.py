"""Cutting Arrow text columns into pre-tokens with NumPy, without a Python loop over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and the offset of each text; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def in_slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """``texts`` in consecutive slices of about ``size`` bytes, so that work on a slice stays within bounds.

    A longer text makes a slice of its own.
    """
    lengths = texts.cast(pa.large_string()).fill_null("")
    ends = np.cumsum(pc.binary_length(lengths).to_numpy())
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts.slice(at, end - at)
        at = end


def merged(cuts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Both sorted arrays as one, without repeats. A stable sort merges runs that are in order already."""
    both = np.sort(np.concatenate([cuts, offsets]), kind="stable")
    return both[np.r_[True, both[1:] != both[:-1]]]


def distinct_pieces(data: np.ndarray, cuts: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The distinct strings between neighbouring ``cuts``, and for each piece the index of its string."""
    if len(cuts) < 2:
        return [], np.zeros(0, np.int64)
    pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data))
    coded = pieces.dictionary_encode()
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()


def sums_between(values: np.ndarray, cuts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the pieces' ``values`` within each text; ``offsets`` are a subset of ``cuts``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(total[np.searchsorted(cuts, offsets)])
