"""Plain-Python statements of the text, sentiment and merge rules, for comparison.

These are deliberately naive (row by row, in memory) and only run on the small
test tables.
"""

from __future__ import annotations

import math
import re
import string
import unicodedata
from itertools import groupby

_WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "


def _cut_spans(text: str, opener: str, closer: str, put: str, repeat_closer: bool = False) -> str:
    out, i = [], 0
    while i < len(text):
        end = text.find(closer, i) if text[i] == opener else -1
        if end < 0 or "\n" in text[i:end]:
            out.append(text[i])
            i += 1
            continue
        i = end + 1
        while repeat_closer and text[i : i + 1] == closer:
            i += 1
        out.append(put)
    return "".join(out)


def _cut_links(text: str) -> str:
    out, i = [], 0
    while i < len(text):
        start = next((p for p in ("http://", "https://", "www.") if text.startswith(p, i)), None)
        end = i + len(start or "")
        if start is None or end == len(text) or text[end] in _WS:
            out.append(text[i])
            i += 1
            continue
        while end < len(text) and text[end] not in _WS:
            end += 1
        i = end
    return "".join(out)


def clean(text: str) -> str:
    """The cleaning rules as a scanner: one character or span after another."""
    plain = "".join(c for c in unicodedata.normalize("NFKD", text.lower()) if ord(c) < 128)
    plain = _cut_links(_cut_spans(plain, "[", "]", " "))
    plain = _cut_spans(plain, "<", ">", "", repeat_closer=True)
    bare = (" " if c == "\n" else c for c in plain if c not in string.punctuation and c != "\r")
    runs = ("".join(run) for _, run in groupby(bare, str.isalnum))
    return "".join(run for run in runs if not any(c.isdigit() for c in run))


def split_ws(text: str) -> list[str]:
    return [t for t in re.split("[" + re.escape(_WS) + "]+", text) if t]


def drop_stop(text: str, stop: set[str]) -> str:
    return " ".join(t for t in text.split(" ") if t not in stop)


def bigrams(text: str) -> list[str]:
    toks = split_ws(text)
    return [f"{a} {b}" for a, b in zip(toks, toks[1:])]


def sentiment(text: str, lexicon: dict[str, tuple[str, float | None]]) -> float:
    toks = [t for t in split_ws(text) if len(t) > 1]
    but = toks.index("but") if "but" in toks else None
    total = 0.0
    for i, tok in enumerate(toks):
        kind, val = lexicon.get(tok, (None, None))
        if kind != "word":
            continue
        v = val or 0.0
        for k, decay in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - k < 0:
                continue
            wkind = lexicon.get(toks[i - k], (None, None))[0]
            if wkind == "word":
                continue
            sign = (v > 0) - (v < 0)
            if wkind == "booster":
                v += 0.293 * decay * sign
            elif wkind == "dampener":
                v -= 0.293 * decay * sign
            if wkind == "negator":
                v *= -0.74
        if but is not None:
            v *= 0.5 if i < but else 1.5
        total += v
    return round(total / math.sqrt(total * total + 15), 4)
