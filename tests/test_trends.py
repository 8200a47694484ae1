"""Trailing means, scoring and trend jobs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import data_dir
from threadlens.operators.rolling import trailing_mean, trailing_mean_plain_window
from threadlens.plans import tables, trends
from threadlens.sources.store import TableStore

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

FRAME_CASES = [
    # subreddit, second, score, 5-hour mean, 10-minute mean
    ("a", 0, 0.5, 0.5, 0.5),
    ("a", 600, -0.5, 0.0, 0.0),
    ("a", 601, 0.75, 0.25, 0.125),
    ("a", 18000, 0.25, 0.25, 0.25),
    ("a", 18001, 1.0, 0.375, 0.625),
    ("a", 18002, None, 0.375, 0.625),
    ("a", 40000, None, None, None),
    ("b", 600, -1.0, -1.0, -1.0),
]


def _frame_df(spark):
    rows = [(s, T0 + dt.timedelta(seconds=t), v) for s, t, v, _, _ in FRAME_CASES]
    return spark.createDataFrame(rows, "subreddit string, ts timestamp, v double")


@pytest.mark.parametrize("width,idx", [(18000, 3), (600, 4)])
def test_frame_edges(spark, width, idx):
    got = trailing_mean(_frame_df(spark), ["subreddit"], "ts", "v", width, "m").collect()
    got = {(r.subreddit, int((r.ts - T0.replace(tzinfo=None)).total_seconds())): r.m for r in got}
    for case in FRAME_CASES:
        want = case[idx]
        value = got[(case[0], case[1])]
        if want is None:
            assert value is None
        else:
            assert value == pytest.approx(want, abs=1e-12)


def _as_map(rows, col):
    return {(r.subreddit, r.api_timestamp): r[col] for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("width", [600, 18000])
def test_bucketed_equals_plain_window_and_ignores_partitioning(spark, scale, width):
    s = tables.post_scores(spark, data_dir(scale))
    ref = _as_map(trailing_mean_plain_window(s, ["subreddit"], "api_timestamp", "sentiment_score_title", width, "m").collect(), "m")
    for parts in (1, 5):
        got = _as_map(
            trailing_mean(s.repartition(parts), ["subreddit"], "api_timestamp", "sentiment_score_title", width, "m").collect(), "m"
        )
        assert got.keys() == ref.keys()
        for k, v in ref.items():
            assert (got[k] is None and v is None) or got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_hot_community_and_dense_seconds(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        sub = "hot" if i % 3 == 0 else f"c{i % 11}"
        rows.append((sub, T0 + dt.timedelta(seconds=rng.randrange(0, 200_000) // 50 * 50), rng.choice([None, rng.uniform(-1, 1)])))
    df = spark.createDataFrame(rows, "subreddit string, api_timestamp timestamp, v double")
    ref = trailing_mean_plain_window(df, ["subreddit"], "api_timestamp", "v", 18000, "m").collect()
    got = trailing_mean(df, ["subreddit"], "api_timestamp", "v", 18000, "m").collect()
    key = lambda r: (r.subreddit, r.api_timestamp, r.v if r.v is not None else -9)
    for a, b in zip(sorted(ref, key=key), sorted(got, key=key)):
        assert key(a) == key(b)
        assert (a.m is None and b.m is None) or a.m == pytest.approx(b.m, rel=1e-9, abs=1e-12)


def _store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.mark.parametrize("kind", ["post", "comment"])
def test_scoring_job(spark, tmp_path, kind):
    folder = data_dir("sf0.01")
    k = trends.KINDS[kind]
    items, scores, lex = k["items"](spark, folder), k["scores"](spark, folder), tables.lexicon(spark, folder)
    store = _store(spark, tmp_path)
    out = trends.scoring_job(store, items, scores, lex, kind).collect()
    uid, text = k["uid"], k["text"]
    old = {(r.subreddit, r.api_timestamp): r for r in scores.collect()}
    scored = {r[uid] for r in scores.collect()}
    lexmap = {r.token: (r.kind, r.valence) for r in lex.collect()}
    due = {r.uuid: r for r in items.collect() if r[text] is not None and r.uuid not in scored}
    got = {(r.subreddit, r.api_timestamp): r for r in out}
    assert len(got) == len(out)
    want_keys = set(old) | {(r.subreddit, r.api_timestamp) for r in due.values()}
    assert set(got) == want_keys
    for key, r in got.items():
        if r[uid] in due:
            item = due[r[uid]]
            assert (item.subreddit, item.api_timestamp) == key
            assert r.sentiment_score_title == pytest.approx(brute.sentiment(brute.clean(item[text]), lexmap), abs=1e-4)
        else:
            assert r == old[key]
    again = trends.scoring_job(store, items, store.read(k["score_table"]), lex, kind).collect()
    assert sorted(again) == sorted(out)


def test_refresh_upsert_has_no_duplicates(spark, tmp_path):
    folder = data_dir("sf0.01")
    store = _store(spark, tmp_path)
    s = tables.post_scores(spark, folder)
    first = trends.refresh_job(store, s, "post").collect()
    second = trends.refresh_job(store, s, "post").collect()
    table = store.read("posts_sentiment_score_avg")
    assert table.count() == table.select("subreddit", "ingest_timestamp").distinct().count() == s.count()
    assert sorted(first) == sorted(second)
    ref = _as_map(trailing_mean_plain_window(s, ["subreddit"], "api_timestamp", "sentiment_score_title", 18000, "m").collect(), "m")
    for r in first:
        want = ref[(r.subreddit, r.ingest_timestamp)]
        assert r.sentiment_score_avg == pytest.approx(want, rel=1e-6)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("kind", ["post", "comment"])
def test_incremental_equals_full_refresh_on_changed_keys(spark, tmp_path, scale, kind):
    folder = data_dir(scale)
    store = _store(spark, tmp_path)
    k = trends.KINDS[kind]
    uid = k["uid"]
    before = k["scores"](spark, folder)
    updated = trends.scoring_job(store, k["items"](spark, folder), before, tables.lexicon(spark, folder), kind)
    inc = {(r.subreddit, r.ingest_timestamp): r.sentiment_score_avg for r in trends.changed_trend_rows(updated, before, kind).collect()}
    new = trends.new_scores(k["items"](spark, folder), before, tables.lexicon(spark, folder), kind)
    narrowed = trends.changed_trend_rows(updated, before, kind, new.select(*trends.SCORE_KEY).distinct()).collect()
    assert {(r.subreddit, r.ingest_timestamp): r.sentiment_score_avg for r in narrowed} == inc
    full = {(r.subreddit, r.ingest_timestamp): r.sentiment_score_avg for r in trends.trend_rows(updated, kind).collect()}
    old = {tuple(r) for r in before.select(uid, "subreddit", "api_timestamp", "sentiment_score_title").collect()}
    changed = [r for r in updated.collect() if (r[uid], r.subreddit, r.api_timestamp, r.sentiment_score_title) not in old]
    affected = set()
    for (sub, t) in full:
        for c in changed:
            if c.subreddit == sub and t - dt.timedelta(seconds=18000) <= c.api_timestamp <= t:
                affected.add((sub, t))
                break
    assert set(inc) == affected
    for k in affected:
        assert inc[k] == full[k]


def test_trend_series_open_range(spark):
    rows = [("a", T0 + dt.timedelta(seconds=s), "u%d" % s, 0.5) for s in (0, 100, 200)]
    df = spark.createDataFrame(rows, "subreddit string, api_timestamp timestamp, post_uid string, sentiment_score_title float")
    out = trends.trend_series(df, "post", T0, T0 + dt.timedelta(seconds=200)).collect()
    assert [r.ingest_timestamp for r in out] == [T0.replace(tzinfo=None) + dt.timedelta(seconds=100)]


def test_scoring_in_two_runs_equals_one(spark, tmp_path):
    folder = data_dir("sf0.01")
    posts, scores, lex = tables.posts(spark, folder), tables.post_scores(spark, folder), tables.lexicon(spark, folder)
    one = trends.scoring_job(_store(spark, tmp_path / "one"), posts, scores, lex, "post").collect()
    halves = posts.withColumn("_h", F.pmod(F.xxhash64("uuid"), F.lit(2)))
    store = _store(spark, tmp_path / "two")
    first = trends.scoring_job(store, halves.filter("_h = 0").drop("_h"), scores, lex, "post")
    second = trends.scoring_job(store, posts, first, lex, "post", unique_keys=True).collect()
    assert sorted(one) == sorted(second)
