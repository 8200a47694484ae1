"""Cleaning, token and word-pair rules: golden cases and whole-table brute force."""

from __future__ import annotations

import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import data_dir
from threadlens.functions.text import clean_text, pairs, split_whitespace
from threadlens.plans import exploration

GOLDEN = [
    ("Hello, World!", "hello world"),
    ("Café Straße", "cafe strae"),
    ("[D] New paper", "  new paper"),
    ("see https://x.io/a?b=1 now", "see  now"),
    ("[link](https://x.io) end", "  end"),
    ("<b>bold</b> text", "bold text"),
    ("x < y and z > w", "x  w"),
    ("GPT-4 and python3 rock", " and  rock"),
    ("Don't stop", "dont stop"),
    ("snake_case", "snakecase"),
    ("a &amp; b", "a amp b"),
    ("a\r\nb", "a b"),
    ("a\tb", "a\tb"),
    ("a[x\ry]b", "a b"),
    ("a[x\ny]b", "ax yb"),
    ("ﬁne™", "fineTM"),
    ("great 😀", "great "),
    ("[deleted]", " "),
    ("", ""),
    ("great <b>fun</b>", "great fun"),
]


def test_clean_golden(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(GOLDEN)] + [(99, None)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", clean_text("t").alias("c")).collect()}
    for i, (_, want) in enumerate(GOLDEN):
        assert got[i] == want, (GOLDEN[i][0], got[i], want)
        assert brute.clean(GOLDEN[i][0]) == want
    assert got[99] is None


def test_pairs_edges(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["a"],), ([],)], "t array<string>")
    got = [r.p for r in df.select(pairs(F.col("t")).alias("p")).collect()]
    assert got == [["a b", "b c"], [], []]


def test_whitespace_split(spark):
    df = spark.createDataFrame([(" a\t\tb\x1fc  ",)], "t string")
    assert df.select(split_whitespace("t").alias("s")).first().s == ["a", "b", "c"]


def _rows(spark, folder, table, col):
    return [r[0] for r in spark.read.parquet(f"{folder}/{table}.parquet").select(col).collect()]


def _stop(spark, folder):
    return {r.word for r in spark.read.parquet(f"{folder}/stop_words.parquet").collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_title_text_whole_table(spark, scale):
    folder = data_dir(scale)
    got = {r.uuid: r.clean_text for r in exploration.clean_title_text(spark, folder).collect()}
    src = spark.read.parquet(f"{folder}/forum_posts.parquet").select("uuid", "title").collect()
    want = {r.uuid: brute.clean(r.title) for r in src if r.title is not None}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query,table,col",
    [
        ("title_word_counts", "forum_posts", "title"),
        ("selftext_word_counts", "forum_posts", "selftext"),
        ("comment_word_counts", "forum_comments", "body"),
    ],
)
def test_word_counts_whole_table(spark, scale, query, table, col):
    folder = data_dir(scale)
    stop = _stop(spark, folder)
    want = Counter()
    for text in _rows(spark, folder, table, col):
        if text is not None:
            want.update(t for t in brute.clean(text).split(" ") if t and t not in stop)
    got = {r.word: r["count"] for r in getattr(exploration, query)(spark, folder).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query,table,col",
    [
        ("title_bigram_counts", "forum_posts", "title"),
        ("selftext_bigram_counts", "forum_posts", "selftext"),
        ("comment_bigram_counts", "forum_comments", "body"),
    ],
)
def test_bigram_counts_whole_table(spark, scale, query, table, col):
    folder = data_dir(scale)
    stop = _stop(spark, folder)
    want = Counter()
    for text in _rows(spark, folder, table, col):
        if text is not None:
            want.update(brute.bigrams(brute.drop_stop(brute.clean(text), stop)))
    got = {r.bigram: r["count"] for r in getattr(exploration, query)(spark, folder).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_title_words_raw(spark, scale):
    folder = data_dir(scale)
    want = Counter()
    for text in _rows(spark, folder, "forum_posts", "title"):
        if text is not None:
            want.update(brute.clean(text).split(" "))
    ranked = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.word, r["count"]) for r in exploration.top_title_words_raw(spark, folder).collect()]
    assert got == ranked


def test_long_texts_clean_in_linear_time(spark):
    # Made up: a million letters without a space, and openers that are never closed.
    texts = ["a" * 1_000_000, "[" * 1_000_000, "<" * 1_000_000, "x[b>\n]<c]\n>>d<e>>f [g]h]"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    start = time.monotonic()
    got = [r.c for r in df.select("i", clean_text("t").alias("c")).orderBy("i").collect()]
    assert time.monotonic() - start < 30
    assert got == ["a" * 1_000_000, "", "", brute.clean(texts[3])]


def test_trigrams(spark):
    folder = data_dir("sf0.001")
    stop = {r.word for r in spark.read.parquet(f"{folder}/stop_words.parquet").collect()}
    want = Counter()
    for source, table, column in (("title", "forum_posts", "title"), ("selftext", "forum_posts", "selftext"), ("comment", "forum_comments", "body")):
        for text in _rows(spark, folder, table, column):
            words = brute.split_ws(brute.drop_stop(brute.clean(text), stop)) if text is not None else []
            want.update((source, " ".join(run)) for run in zip(words, words[1:], words[2:]))
    got = {(r.source, r.trigram): r["count"] for r in exploration.trigram_counts(spark, folder).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query,table,col",
    [
        ("title_length_histogram", "forum_posts", "title"),
        ("selftext_length_histogram", "forum_posts", "selftext"),
        ("comment_length_histogram", "forum_comments", "body"),
    ],
)
def test_length_histograms(spark, scale, query, table, col):
    folder = data_dir(scale)
    lengths = [len(brute.clean(t)) for t in _rows(spark, folder, table, col) if t is not None]
    lo, hi = min(lengths), max(lengths)
    want = Counter()
    for n in lengths:
        want[1 if hi == lo else min(int((n - lo) * 20 // (hi - lo)) + 1, 20)] += 1
    got = {r.bucket: r.n for r in getattr(exploration, query)(spark, folder).collect()}
    assert got == dict(want)
    for r in getattr(exploration, query)(spark, folder).collect():
        assert abs(r.bucket_lo - (lo + (r.bucket - 1) * (hi - lo) / 20)) < 1e-9
        assert abs(r.bucket_hi - (lo + r.bucket * (hi - lo) / 20)) < 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_words_by_subreddit(spark, scale):
    folder = data_dir(scale)
    stop = _stop(spark, folder)
    rows = spark.read.parquet(f"{folder}/forum_posts.parquet").select("subreddit", "title").collect()
    per = {}
    for r in rows:
        if r.title is None:
            continue
        c = per.setdefault(r.subreddit, Counter())
        c.update(t for t in brute.clean(r.title).split(" ") if t and t not in stop)
    want = set()
    for sub, c in per.items():
        for rank, (w, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:15], 1):
            want.add((sub, rank, w, n))
    got = {(r.subreddit, r.rank, r.word, r["count"]) for r in exploration.top_words_by_subreddit(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_selftext_words_raw(spark, scale):
    folder = data_dir(scale)
    want = Counter()
    for text in _rows(spark, folder, "forum_posts", "selftext"):
        if text is not None:
            want.update(brute.clean(text).split(" "))
    ranked = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.word, r["count"]) for r in exploration.top_selftext_words_raw(spark, folder).collect()]
    assert got == ranked


@pytest.mark.parametrize("top, counts", [
    ("top_title_words", "title_word_counts"), ("top_selftext_words", "selftext_word_counts"),
    ("top_comment_words", "comment_word_counts"), ("top_title_bigrams", "title_bigram_counts"),
    ("top_selftext_bigrams", "selftext_bigram_counts"), ("top_comment_bigrams", "comment_bigram_counts"),
])
def test_top_terms_lead_the_full_counts(spark, top, counts):
    folder = data_dir("sf0.001")
    full = getattr(exploration, counts)(spark, folder)
    terms = [c for c in full.columns if c != "count"]
    ranked = sorted(full.collect(), key=lambda r: (-r["count"], *[r[c] for c in terms]))
    got = getattr(exploration, top)(spark, folder).collect()
    assert len(got) >= 10
    assert [tuple(r[c] for c in full.columns) for r in got] == [tuple(r) for r in ranked[: len(got)]]
