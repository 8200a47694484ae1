"""Tokenizer alignment against a plain-Python version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from threadlens.llm import alignment
from threadlens.llm.alignment import align_tokenizers, byte_level_tokens, merge, packed_run, piece_tokens

ODD = [
    None, "", " ", "a", " two  spaces ", "tabs\tand\nlines\r\n", "<|endoftext|> </s> <s>", "mark ▁ here", "naïve Ünïcödé 漢字 🙂", "x" * 30_000,
    "same words", "same words", "ends with space ", "　wide spaces\x1cand \x00 more", "don't we'll 12345 3.14!!",
]


def files() -> list[bytes]:
    return [open(os.path.join(os.environ["TOKENIZER_DIR"], n), "rb").read() for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected(texts: list[str | None]) -> list[tuple]:
    """Both libraries on whole texts, and groups found token by token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    left, right = files()
    one, two = Tokenizer.from_buffer(left), SentencePieceProcessor(model_proto=right)
    one.encode_special_tokens = True
    spell = byte_level_tokens(left), piece_tokens(two)
    found, holders = [], Counter()
    for text in texts:
        sides = [one.encode(" " + text, add_special_tokens=False).ids, two.encode(text)] if text else [[], []]
        raw = b"" if not text else (" " + text).encode()
        groups, rest, done = [], [list(s) for s in sides], [0, 0]
        if any(b"".join(spell[k][i] for i in sides[k]) != raw for k in (0, 1)):
            sides, rest = [[], []], [[], []]
        while rest[0]:
            group = [[], []]
            while not group[0] or not group[1] or done[0] != done[1]:
                k = int(done[0] > done[1]) if group[0] or group[1] else 0
                token = rest[k].pop(0)
                group[k].append(token)
                done[k] += len(spell[k][token])
            groups.append(group)
        links = [(a, b) for g in groups for a in g[0] for b in g[1]]
        holders.update(set(links))
        found.append((sides, groups, links))
    best = {}
    for (a, _), n in holders.items():
        best[a] = max(best.get(a, 0), n)
    out = []
    for sides, groups, links in found:
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
        out.append((len(sides[0]), len(sides[1]), len(groups), len(links), digest, sum(holders[p] == best[p[0]] for p in links), sum(holders[p] for p in links)))
    return out


def test_alignment_equals_whole_texts_token_by_token(spark):
    shuffled = random.Random(5)
    alphabet = ["a", "the", "Ing", " ", "  ", "\n", ".", "é", "漢", "7", "'s", "▁", "-", "qu"]
    texts = ODD + ["".join(shuffled.choices(alphabet, k=shuffled.randint(1, 40))) for _ in range(400)]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, chunk string").repartition(5)
    got = align_tokenizers(table, *files()).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == expected(texts)
    assert align_tokenizers(table.limit(0), *files()).count() == 0


def test_runs_merge_in_order_whatever_their_blocks(monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK", 7)
    numbers = np.random.default_rng(3)
    runs, want = [], Counter()
    for size in (0, 1, 7, 50, 300):
        codes = np.unique(numbers.integers(0, 400, size))
        counts = numbers.integers(1, 9, len(codes))
        want.update(dict(zip(codes.tolist(), counts.tolist())))
        runs.append(packed_run(codes, counts))
    got = list(merge(runs))
    codes = np.concatenate([c for c, _ in got]).tolist()
    assert codes == sorted(want) and np.concatenate([n for _, n in got]).tolist() == [want[c] for c in codes]


@pytest.mark.parametrize("rows", [1, 3])
def test_many_chunks_take_several_merges(spark, monkeypatch, rows):
    monkeypatch.setattr(alignment, "FAN_IN", rows + 1)
    texts = [f"word{i % 3} and more text" for i in range(12)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(12)
    assert [tuple(r)[1:] for r in sorted(align_tokenizers(table, *files()).collect())] == expected(texts)
