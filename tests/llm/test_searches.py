"""Benchmark search against brute force, and the URL trees on held-out URLs. All texts and URLs are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.test_operators import documents, prose
from threadlens.llm.decontamination import benchmark_matches
from threadlens.llm.url_filter import host_of, path_of, train_url_filter


def shingles(text):
    words = text.split()
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def best_similarity(text, item):
    """The highest weighted Jaccard similarity of any run as long as the item."""
    own, want = shingles(text), Counter(shingles(item))
    size, best = sum(want.values()), 0.0
    for start in range(max(len(own) - size, 0) + 1):
        run = Counter(own[start:start + size])
        both = sum((run & want).values())
        best = max(best, both / (sum(run.values()) + size - both))
    return best


def variants(item, seed):
    words, rng = item.split(), random.Random(seed)
    third, half = len(words) // 3, len(words) // 2
    edited = [w if rng.random() > 0.03 else "edited" for w in words]
    yield words
    yield words[half:] + words[:half]
    yield words[2 * third:] + words[third:2 * third] + words[:third]
    yield edited
    yield words[:half] + ["an", "insertion"] + words[half:]
    yield words[:half]
    yield [w for i in range(0, len(words), 6) for w in reversed(words[i:i + 6])]


def test_benchmark_matches_equal_brute_force_whatever_the_order(spark):
    items = {i: prose(100 + i, 60 + 25 * i) for i in range(4)}
    texts = [f"{prose(7 * i + n, 90)} {' '.join(v)} {prose(9 * i + n + 50, 200)}" for i, item in items.items() for n, v in enumerate(variants(item, i))]
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in benchmark_matches(documents(spark, [(i, t, "a") for i, t in enumerate(texts)]), bench).collect()}
    want = {(d, i): best_similarity(t, item) for d, t in enumerate(texts) for i, item in items.items()}
    want = {pair: s for pair, s in want.items() if s >= 0.8}
    assert len(want) >= 12
    assert got == pytest.approx(want)


def test_trees_judge_urls_that_they_have_not_seen(spark):
    rng, rows = random.Random(3), []
    for i in range(1200):
        site = f"{rng.choice(['news', 'wiki', 'blog'])}{rng.randrange(90)}.{rng.choice(['test', 'example'])}"
        if i % 2:
            query = "&".join(f"{rng.choice('abcdef')}={rng.randrange(10**6)}" for _ in range(rng.randrange(2, 6)))
            rows.append((f"http://win-cash-{rng.randrange(10**6)}.{site}/{rng.randrange(10**8)}?{query}", True))
        else:
            rows.append((f"http://{site}/{'/'.join(prose(i, rng.randrange(1, 5)).split())}", False))
    table = spark.createDataFrame(rows, "url string, blocked boolean")
    held_out = F.crc32(F.col("url").cast("binary")) % 4 == 0
    urls = table.filter(held_out).select("*", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = train_url_filter(table.filter(~held_out)).score(urls).collect()
    assert len(judged) > 200
    assert sum((r.score >= 0.5) == r.blocked for r in judged) / len(judged) > 0.95
