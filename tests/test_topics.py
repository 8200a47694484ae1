"""Word topics, body rankings and exact quantiles against plain Python over whole tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tests import brute
from tests.conftest import data_dir
from threadlens.operators.profile import describe_numeric, exact_quantiles
from threadlens.plans import archive, sentiment, tables, topics

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def words_of(text, stop):
    return {w for w in brute.clean(text).split(" ") if w} - stop


@SCALES
def test_weekly_word_trends(spark, scale):
    folder = data_dir(scale)
    stop = {r.word for r in tables.stop_words(spark, folder).collect()}
    texts = [(r.api_timestamp, r.title) for r in tables.posts(spark, folder).collect()]
    texts += [(r.api_timestamp, r.body) for r in tables.comments(spark, folder).collect()]
    total, held = Counter(), Counter()
    for at, text in texts:
        if text is not None:
            week = at.date() - dt.timedelta(days=at.weekday())
            total[week] += 1
            held.update((week, w) for w in words_of(text, stop))
    got = topics.weekly_word_trends(spark, folder).collect()
    assert {(r.week_start, r.word): r.n_texts for r in got} == dict(held)
    for r in got:
        before = r.week_start - dt.timedelta(days=7)
        assert r.share == pytest.approx(r.n_texts / total[r.week_start])
        assert r.previous_share == (pytest.approx(held[before, r.word] / total[before]) if total[before] else None)


def test_week_without_texts_is_told_from_a_week_without_the_word(spark):
    # Texts made up for the test: weeks of 5 and 12 January and of 26 January.
    texts = spark.createDataFrame(
        [("2026-01-11 23:59:59", "old word"), ("2026-01-12 00:00:00", "new"), ("2026-01-26 08:00:00", "new")], "at string, clean_text string"
    ).selectExpr("cast(at as timestamp) AS api_timestamp", "clean_text")
    totals = spark.createDataFrame([("2026-01-05", 1), ("2026-01-12", 1), ("2026-01-26", 1)], "d string, texts long").selectExpr("cast(d as date) AS week_start", "texts")
    got = topics.word_weeks(texts, totals, spark.createDataFrame([("old",)], "word string")).collect()
    assert {(str(r.week_start), r.word): r.previous_share for r in got} == {
        ("2026-01-05", "word"): None, ("2026-01-12", "new"): 0.0, ("2026-01-26", "new"): None,
    }


@SCALES
def test_comment_word_sentiment(spark, scale):
    folder = data_dir(scale)
    stop = {r.word for r in tables.stop_words(spark, folder).collect()}
    comments, found = defaultdict(list), defaultdict(list)
    for r in tables.comments(spark, folder).collect():
        comments[r.uuid].append(r)
    for s in tables.comment_scores(spark, folder).collect():
        for r in comments[s.comment_uid]:
            if r.body is not None:
                for w in words_of(r.body, stop):
                    found[r.subreddit, w].append(s.sentiment_score_title)
    got = {(r.subreddit, r.word): (r.n_comments, r.mean_sentiment) for r in topics.comment_word_sentiment(spark, folder).collect()}
    assert {k: n for k, (n, _) in got.items()} == {k: len(v) for k, v in found.items()}
    assert all(got[k][1] == pytest.approx(sum(v) / len(v), abs=1e-6) for k, v in found.items())


@SCALES
def test_body_sentiment_ranking(spark, scale):
    folder = data_dir(scale)
    stop = {r.word for r in tables.stop_words(spark, folder).collect()}
    lexicon = {r.token: (r.kind, r.valence) for r in tables.lexicon(spark, folder).collect()}
    got = sentiment.body_sentiment_ranking(spark, folder).collect()
    for kind, table, column in (("post", tables.posts, "selftext"), ("comment", tables.comments, "body")):
        own = sorted((r for r in got if r.kind == kind), key=lambda r: r.position)
        assert [r.position for r in own] == list(range(1, len(own) + 1))
        assert own == sorted(own, key=lambda r: (r.sentiment_score, r.uuid))
        texts = {r.uuid: r[column] for r in table(spark, folder).collect() if r[column] is not None}
        assert {r.uuid for r in own} == set(texts)
        for r in own:
            assert r.clean_text == brute.clean(texts[r.uuid])
            kept = " ".join(w for w in r.clean_text.split(" ") if w not in stop)
            assert r.sentiment_score == pytest.approx(brute.sentiment(kept, lexicon), abs=1e-4)


def test_exact_quantiles_of_any_distribution(spark):
    numbers = random.Random(4)
    for values in ([7.0], [1.0, 2.0], [5.0] * 50, [numbers.choice([0.0, 1.0, numbers.random()]) for _ in range(999)], [float(i) for i in range(400)]):
        shares = {"a": 0.0, "b": 0.1, "c": 0.5, "d": 0.77, "e": 1.0}
        ordered, want = sorted(values), []
        for share in shares.values():
            at = share * (len(values) - 1)
            low, high = ordered[int(at)], ordered[min(int(at) + 1, len(values) - 1)]
            want.append(low + (high - low) * (at - int(at)))
        table = spark.createDataFrame([(v,) for v in [*values, None]], "x double").repartition(6)
        assert tuple(exact_quantiles(table, "x", shares).first()) == pytest.approx(want)
    empty = describe_numeric(table.limit(0), "x").first()
    assert empty["count"] == 0 and empty.q50 is None


def test_summary_counts_scores_beyond_the_stored_range(spark, tmp_path):
    # Export rows made up for the test. The load can't store the first score; the summary reads it as a number.
    rows = [("3000000000",), ("1.0",), ("-2",), ("NA",), ("1e3",), ("",)]
    columns = [f"'x' AS {c}" for c in ("id", "num_comments", "author", "title", "post", "subreddit", "created_timestamp", "full_link")]
    spark.createDataFrame(rows, "score string").selectExpr("score", *columns).write.parquet(str(tmp_path / "post_archive.parquet"))
    got = archive.archive_score_summary(spark, str(tmp_path)).first()
    assert (got["count"], got.min, got.q50, got.max) == (3, -2.0, 1.0, 3_000_000_000.0)
