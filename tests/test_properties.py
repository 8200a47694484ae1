"""Property tests: random inputs, Spark against the plain-Python statement of each rule.

Each generated example is one Spark job over a list of rows, so a handful of
examples covers hundreds of inputs.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute
from threadlens.functions.sentiment import score_text
from threadlens.functions.text import clean_text
from threadlens.operators.merge import collapse_writes, with_write_seq
from threadlens.operators.rolling import trailing_mean, trailing_mean_plain_window

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up text pieces that exercise every cleaning step.
PIECES = [
    "a", "Ab", "x1", "9", " ", "  ", "\t", "\n", "\r", "\r\n", "\x0b", "\x1f", "[", "]", "<", ">", "(", ")",
    "http://", "https://", "www.", "x.io/a?b=1", "'", "_", "-", "!", "&amp;", "é", "ß", "ﬁ", "™", "😀", "Ä",
    "[D]", "<b>", "</b>", "GPT-4", "don't", "İ", "ǅ",
]

texts = st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=1, max_size=60)


@SETTINGS
@given(texts)
def test_clean_text_matches_python(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", clean_text("t").alias("c")).collect()}
    for i, t in enumerate(batch):
        assert got[i] == brute.clean(t), repr(t)


# A made-up word list for the sentiment properties.
LEXICON = [
    ("good", 2.0, "word"), ("bad", -2.5, "word"), ("meh", 0.5, "word"), ("odd", None, "word"),
    ("very", None, "booster"), ("really", None, "booster"), ("barely", None, "dampener"),
    ("not", None, "negator"), ("never", None, "negator"),
]
WORDS = ["good", "bad", "meh", "odd", "very", "really", "barely", "not", "never", "but", "x", "the", "a"]
sentences = st.lists(
    st.lists(st.sampled_from(WORDS), max_size=14).map(" ".join), min_size=1, max_size=60
)


@SETTINGS
@given(sentences)
def test_sentiment_matches_python(spark, batch):
    lex = spark.createDataFrame(LEXICON, "token string, valence double, kind string")
    table = {t: (k, v) for t, v, k in LEXICON}
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    got = {r.i: r.s for r in score_text(df, "t", lex, "i", "s").collect()}
    for i, t in enumerate(batch):
        want = brute.sentiment(t, table)
        assert abs(got[i] - want) < 1e-4, t
        assert -1.0 <= got[i] <= 1.0


T0 = dt.datetime(2026, 1, 1)
points = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 60_000), st.one_of(st.none(), st.floats(-1, 1))),
    min_size=1,
    max_size=80,
)


@SETTINGS
@given(points, st.sampled_from([600, 18_000]))
def test_trailing_mean_matches_window(spark, rows, width):
    df = spark.createDataFrame(
        [(g, T0 + dt.timedelta(seconds=s), v) for g, s, v in rows], "g string, ts timestamp, v double"
    )
    ref = trailing_mean_plain_window(df, ["g"], "ts", "v", width, "m").collect()
    got = trailing_mean(df.repartition(3), ["g"], "ts", "v", width, "m").collect()
    key = lambda r: (r.g, r.ts, r.v if r.v is not None else 9.0)
    for a, b in zip(sorted(ref, key=key), sorted(got, key=key)):
        assert key(a) == key(b)
        assert (a.m is None) == (b.m is None)
        if a.m is not None:
            assert abs(a.m - b.m) <= 1e-9 * max(1.0, abs(a.m))


writes = st.lists(
    st.tuples(
        st.sampled_from(["k1", "k2", "k3"]),
        st.integers(0, 30),
        st.one_of(st.none(), st.sampled_from(["ann", "bo", "cy"])),
        st.integers(-5, 5),
    ),
    min_size=1,
    max_size=40,
    unique_by=lambda w: w[1],
)


@SETTINGS
@given(writes)
def test_merge_equals_sequential_writes(spark, rows):
    df = spark.createDataFrame(rows, "k string, seq int, author string, score int")
    tagged = with_write_seq(df, F.struct(F.col("seq").alias("s")), ["author"])
    got = {r.k: (r.author, r.score) for r in collapse_writes(tagged, ["k"], ["score"], ["author"]).collect()}
    state = {}
    for k, seq, author, score in sorted(rows, key=lambda w: w[1]):
        cur = state.setdefault(k, [None, None])
        cur[1] = score
        if author is not None:
            cur[0] = author
    assert got == {k: tuple(v) for k, v in state.items()}
    # Merging in two parts, in either order, gives the same rows.
    first, second = tagged.filter(F.col("seq") < 15), tagged.filter(F.col("seq") >= 15)
    for a, b in ((first, second), (second, first)):
        part = collapse_writes(a, ["k"], ["score"], ["author"])
        again = collapse_writes(part.unionByName(b.select(*part.columns)), ["k"], ["score"], ["author"])
        assert {r.k: (r.author, r.score) for r in again.collect()} == got
