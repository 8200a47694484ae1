"""Sentiment rules: golden cases, both lookup paths, and whole-table brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import data_dir
from threadlens.functions import lookup
from threadlens.functions.sentiment import score_text
from threadlens.plans import sentiment as S

# Word list made up for these cases.
TEST_LEXICON = [
    ("good", 2.0, "word"), ("great", 3.0, "word"), ("love", 3.0, "word"),
    ("bad", -2.5, "word"), ("awful", -2.0, "word"),
    ("very", None, "booster"), ("slightly", None, "dampener"), ("not", None, "negator"),
]

GOLDEN = [
    ("good", 0.4588), ("not good", -0.357), ("very good", 0.5095), ("not very good", -0.4013),
    ("bad", -0.5423), ("very bad", -0.5849), ("good but awful", -0.4588), ("good great", 0.7906),
    ("table", 0.0), ("", 0.0), ("good but bad", -0.5789),
]


def _lex(spark):
    return spark.createDataFrame(TEST_LEXICON, "token string, valence double, kind string")


def _score(spark, texts, limit=None):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    if limit is not None:
        old = lookup.LITERAL_LOOKUP_LIMIT
        lookup_limit = limit
        out = score_text_with_limit(df, _lex(spark), lookup_limit)
        assert lookup.LITERAL_LOOKUP_LIMIT == old
        return out
    return {r.id: r.s for r in score_text(df, "t", _lex(spark), "id", "s").collect()}


def score_text_with_limit(df, lex, limit):
    from threadlens.functions.sentiment import compound_from_annotated, first_but, scoring_tokens

    toks = df.withColumn("_tok", F.coalesce(scoring_tokens(F.col("t")), F.array().cast("array<string>")))
    ann = lookup.annotate_tokens(toks, "id", "_tok", lex, "token", ["valence", "kind"], "_ann", limit)
    ann = ann.withColumn("_but", first_but(F.col("_ann")))
    out = ann.select("id", compound_from_annotated(F.col("_ann"), F.col("_but")).cast("float").alias("s"))
    return {r.id: r.s for r in out.collect()}


def test_golden_scores(spark):
    got = _score(spark, [t for t, _ in GOLDEN])
    lex = {t: (k, v) for t, v, k in TEST_LEXICON}
    for i, (text, want) in enumerate(GOLDEN):
        assert got[i] == pytest.approx(want, abs=1e-4), text
        assert brute.sentiment(text, lex) == pytest.approx(want, abs=1e-4), text


def test_join_path_equals_literal_path(spark):
    texts = [t for t, _ in GOLDEN] + ["very very good but not bad", "slightly awful love", None]
    literal = _score(spark, texts)
    joined = _score(spark, texts, limit=0)
    assert literal == joined


def test_dampener_and_distance(spark):
    lex = {t: (k, v) for t, v, k in TEST_LEXICON}
    for text in ["slightly good", "very x good", "very x y good", "very x y z good", "not x y good"]:
        got = _score(spark, [text])[0]
        assert got == pytest.approx(brute.sentiment(text, lex), abs=1e-4), text


def _lexicon(spark, folder):
    rows = spark.read.parquet(f"{folder}/lexicon.parquet").collect()
    return {r.token: (r.kind, r.valence) for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_title_sentiment_whole_table(spark, scale):
    folder = data_dir(scale)
    lex = _lexicon(spark, folder)
    src = spark.read.parquet(f"{folder}/forum_posts.parquet").select("uuid", "title").collect()
    want = {r.uuid: brute.sentiment(brute.clean(r.title), lex) for r in src if r.title is not None}
    got = {r.uuid: r.sentiment for r in S.title_sentiment(spark, folder).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-4), k


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ranking_and_means(spark, scale):
    folder = data_dir(scale)
    lex = _lexicon(spark, folder)
    stop = {r.word for r in spark.read.parquet(f"{folder}/stop_words.parquet").collect()}
    src = spark.read.parquet(f"{folder}/forum_posts.parquet").select("uuid", "subreddit", "title").collect()
    scored = [
        (r.uuid, r.subreddit, brute.sentiment(brute.drop_stop(brute.clean(r.title), stop), lex))
        for r in src if r.title is not None
    ]
    ranking = S.title_sentiment_ranking(spark, folder).collect()
    assert [r.position for r in sorted(ranking, key=lambda r: r.position)] == list(range(1, len(scored) + 1))
    by_pos = [r.uuid for r in sorted(ranking, key=lambda r: r.position)]
    want_order = [u for u, _, s in sorted(scored, key=lambda x: (x[2], x[0]))]
    assert by_pos == want_order
    top = [r.uuid for r in S.most_positive_titles(spark, folder).collect()]
    assert top == [u for u, _, s in sorted(scored, key=lambda x: (-x[2], x[0]))][:5]
    means = {r.subreddit: (r.mean_sentiment, r.n) for r in S.mean_title_sentiment_by_subreddit(spark, folder).collect()}
    per = {}
    for _, sub, s in scored:
        per.setdefault(sub, []).append(s)
    assert set(means) == set(per)
    for sub, vals in per.items():
        assert means[sub][1] == len(vals)
        assert means[sub][0] == pytest.approx(sum(vals) / len(vals), abs=1e-6)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mean_selftext_sentiment(spark, scale):
    folder = data_dir(scale)
    lex = _lexicon(spark, folder)
    stop = {r.word for r in spark.read.parquet(f"{folder}/stop_words.parquet").collect()}
    per = {}
    for r in spark.read.parquet(f"{folder}/forum_posts.parquet").select("subreddit", "selftext").collect():
        if r.selftext is not None:
            per.setdefault(r.subreddit, []).append(brute.sentiment(brute.drop_stop(brute.clean(r.selftext), stop), lex))
    got = {r.subreddit: (r.mean_sentiment, r.n) for r in S.mean_selftext_sentiment_by_subreddit(spark, folder).collect()}
    assert set(got) == set(per)
    for sub, vals in per.items():
        assert got[sub][1] == len(vals)
        assert got[sub][0] == pytest.approx(sum(vals) / len(vals), abs=1e-6)


@pytest.mark.parametrize("limit", [0, 50_000])
def test_repeated_tokens_take_the_least_row(spark, limit):
    words = spark.createDataFrame([("fine", 2.0, "word"), ("fine", -1.0, "word"), ("fine", 1.0, "word")], "token string, valence double, kind string")
    texts = spark.createDataFrame([(1, ["fine"])], "id long, tok array<string>")
    found = lookup.annotate_tokens(texts, "id", "tok", words.coalesce(1), "token", ["valence", "kind"], "out", limit)
    assert [a.valence for a in found.first().out] == [-1.0]
