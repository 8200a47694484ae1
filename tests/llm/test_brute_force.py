"""Mixing, line removal and exact dedup against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tests.llm.test_operators import documents, prose
from threadlens.llm.exact_dedup import exact_duplicates
from threadlens.llm.line_dedup import drop_common_lines
from threadlens.llm.mixing import mix_documents, mixture

SPACES = " \t\n\x0b\x0c\r"


def shares(sizes, weights, most):
    """Targets by repeated resharing: whatever exceeds a source's limit goes to the others by weight."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, rest = {}, set(order), sum(sizes.values())
    while free:
        level = rest / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > most * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in over}
        rest -= sum(most * sizes[s] for s in over)
        free -= over
    return target


@pytest.mark.parametrize("seed", [1, 2])
def test_mix_meets_independently_computed_targets(spark, seed):
    rng = random.Random(seed)
    source = [*"abcdef", "É", None]
    rows = [(i, prose(i, rng.randrange(1, 60)), source[min(7, int(rng.expovariate(0.5)))]) for i in range(2500)]
    rows += [(9001, None, "a"), (9002, "", "empty"), (9003, " \n", None)]
    docs = documents(spark, rows)
    of = {i: s for i, _, s in rows}
    size = {i: len((t or "").split()) for i, t, _ in rows}
    sizes = Counter({s: 0 for s in of.values()})
    for i, n in size.items():
        sizes[of[i]] += n
    want, taken = shares(sizes, [5, 2, 1], 3), Counter()
    got = mixture(docs, [5, 2, 1], shard_words=20_000).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r["size"], r.source_size) == (size[r.doc_id], sizes[of[r.doc_id]])
        assert r.target == pytest.approx(want[of[r.doc_id]])
        assert r.taken in [n * r["size"] for n in range(4)]
        taken[of[r.doc_id]] += r.taken
    assert all(abs(taken[s] - want[s]) <= max(0.02 * want[s], 5) for s in want)
    again = mix_documents(docs, [5, 2, 1], shard_words=20_000).collect()
    copies = Counter(r.doc_id for r in again)
    assert copies == Counter({r.doc_id: r.taken // r["size"] for r in got if r.taken})


def test_line_removal_equals_brute_force(spark):
    rng = random.Random(4)
    lines = [f"{rng.choice(['', ' ', chr(9)])}{rng.choice(['Line', 'LINE', 'line'])} {i}{rng.choice(['', ' ', chr(13)])}" for i in range(60)] + ["", " ", "\u00a0", "É", "é"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(150)] + [None, "", "\n", "\n\n"]

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACES))

    seen = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    want = {}
    for i, t in enumerate(texts):
        all_lines = (t or "").split("\n")
        stay = [x for x in all_lines if seen[key(x)] < 10]
        want[i] = ("\n".join(stay), len(all_lines), len(all_lines) - len(stay))
    got = drop_common_lines(documents(spark, [(i, t, "a") for i, t in enumerate(texts)]), 10).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got} == want
    assert any(n for _, _, n in want.values()) and any(not n for _, _, n in want.values())


def test_exact_dedup_equals_brute_force(spark):
    rng = random.Random(6)
    texts = [None, "", " \n"] + ["".join(rng.choice([w, w + " ", w + chr(10)]) for w in prose(i % 90, 8 + i % 3).split()) for i in range(400)]
    bare = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    groups: dict[str, list[int]] = {}
    for i, b in enumerate(bare):
        groups.setdefault(b, []).append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()}
    for members in groups.values():
        keep = min(members, key=lambda i: (-len(texts[i] or ""), i))
        assert all(got[i] == (keep, len(members), i == keep) for i in members)
