"""Streaming jobs end where the batch jobs end, whatever the batching and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from threadlens import schemas
from threadlens.plans import ingest, tables, trends
from threadlens.sources.store import TableStore
from threadlens.streaming import activity, scores
from threadlens.streaming import ingest as stream_ingest


def _land(spark, frame, folder, name, files):
    """Land ``frame`` as ``files`` files in random order, like pages arriving out of order."""
    frame.withColumn("_r", F.rand(11)).repartition(files, "_r").drop("_r").write.parquet(f"{folder}/{name}.parquet")


def _no_uuid(rows, drop):
    return sorted(tuple(v for k, v in r.asDict().items() if k not in drop) for r in rows)


@pytest.mark.parametrize("kind", ["post", "comment"])
def test_stream_ingest_equals_batch(spark, tmp_path, kind):
    folder = data_dir("sf0.01")
    k = ingest.KINDS[kind]
    listing, stored, comm = k["listing"](spark, folder), k["stored"](spark, folder), tables.communities(spark, folder)
    landing = str(tmp_path / "landing")
    _land(spark, listing, landing, stream_ingest.LISTING_FILES[kind], 3)
    store = TableStore(spark, str(tmp_path / "store"))
    got = stream_ingest.stream_ingest(spark, landing, stored, comm, kind, store, max_files_per_trigger=1).drop("day").collect()
    want = ingest.ingest_job(TableStore(spark, str(tmp_path / "batch")), listing, stored, comm, kind).collect()
    assert _no_uuid(got, {"uuid"}) == _no_uuid(want, {"uuid"})
    stored_uuids = {r.uuid for r in stored.collect()}
    written = {(r.subreddit, r.api_timestamp) for r in ingest.mapped_writes(ingest.handled(listing, comm, k["limit"]), kind).collect()}
    assert all(r.uuid not in stored_uuids for r in got if (r.subreddit, r.api_timestamp) in written)


def test_stream_ingest_survives_a_stop(spark, tmp_path):
    folder = data_dir("sf0.01")
    listing, stored, comm = tables.post_listing(spark, folder), tables.posts(spark, folder), tables.communities(spark, folder)
    landing = str(tmp_path / "landing")
    _land(spark, listing, landing, "post_listing", 3)
    store = TableStore(spark, str(tmp_path / "store"))
    calls = []

    def stop_once(written, epoch):
        calls.append(epoch)
        if len(calls) == 2:
            raise RuntimeError("stopped for the test")

    with pytest.raises(Exception):
        stream_ingest.stream_ingest(spark, landing, stored, comm, "post", store, 1, on_batch=stop_once)
    got = stream_ingest.stream_ingest(spark, landing, stored, comm, "post", store, 1).drop("day").collect()
    want = ingest.ingest_job(TableStore(spark, str(tmp_path / "batch")), listing, stored, comm, "post").collect()
    assert _no_uuid(got, {"uuid"}) == _no_uuid(want, {"uuid"})


def test_stream_trends_equal_batch_refresh(spark, tmp_path):
    folder = data_dir("sf0.01")
    s = tables.post_scores(spark, folder)
    landing = str(tmp_path / "landing")
    _land(spark, s, landing, "post_scores", 3)
    store = TableStore(spark, str(tmp_path / "store"))
    got = scores.stream_trends(spark, landing, store, max_files_per_trigger=1).collect()
    want = trends.trend_rows(s, "post").collect()
    assert _no_uuid(got, {"uuid"}) == _no_uuid(want, {"uuid"})


def test_stream_score_comments_equals_ingest_then_score(spark, tmp_path):
    folder = data_dir("sf0.01")
    listing, stored, comm = tables.comment_listing(spark, folder), tables.comments(spark, folder), tables.communities(spark, folder)
    sc, lex = tables.comment_scores(spark, folder), tables.lexicon(spark, folder)
    landing = str(tmp_path / "landing")
    _land(spark, listing, landing, "comment_listing", 3)
    store = TableStore(spark, str(tmp_path / "store"))
    got = scores.stream_score(spark, landing, stored, sc, comm, lex, store, max_files_per_trigger=1).collect()
    batch = TableStore(spark, str(tmp_path / "batch"))
    merged = ingest.ingest_job(batch, listing, stored, comm, "comment")
    want = trends.scoring_job(batch, merged, sc, lex, "comment").collect()
    assert _no_uuid(got, {"comment_uid"}) == _no_uuid(want, {"comment_uid"})


def test_stream_activity_windows(spark, tmp_path):
    folder = data_dir("sf0.01")
    listing = tables.comment_listing(spark, folder)
    landing = str(tmp_path / "landing")
    _land(spark, listing, landing, "comment_listing", 4)
    store = TableStore(spark, str(tmp_path / "store"))
    got = activity.stream_activity_windows(spark, landing, store, 1).collect()
    first = {}
    for r in listing.collect():
        if r.created_utc is None:
            continue
        cand = (int(r.created_utc), r.subreddit.display_name)
        if r.id not in first or cand < first[r.id]:
            first[r.id] = cand
    want = {}
    for t, sub in first.values():
        start = t // 600 * 600
        want[(sub, start)] = want.get((sub, start), 0) + 1
    epoch = dt.datetime(1970, 1, 1)
    got_map = {(r.subreddit, int((r.window_start - epoch).total_seconds())): r.n_comments for r in got}
    assert got_map == want
    assert all((r.window_end - r.window_start).total_seconds() == 600 for r in got)


def test_stream_ingest_from_json_lines(spark, tmp_path):
    folder = data_dir("sf0.01")
    listing, stored, comm = tables.comment_listing(spark, folder), tables.comments(spark, folder), tables.communities(spark, folder)
    landing = str(tmp_path / "landing")
    listing.repartition(3).write.json(f"{landing}/comment_listing")
    store = TableStore(spark, str(tmp_path / "store"))
    got = stream_ingest.stream_ingest(spark, landing, stored, comm, "comment", store, 1, fmt="json").drop("day").collect()
    want = ingest.ingest_job(TableStore(spark, str(tmp_path / "batch")), listing, stored, comm, "comment").collect()
    assert _no_uuid(got, {"uuid"}) == _no_uuid(want, {"uuid"})


def test_stream_batch_of_rejects_only(spark, tmp_path):
    folder = data_dir("sf0.01")
    listing, stored, comm = tables.comment_listing(spark, folder), tables.comments(spark, folder), tables.communities(spark, folder)
    untracked = listing.join(comm.filter("tracked"), listing["subreddit.display_name"] == comm["subreddit"], "left_anti")
    landing = str(tmp_path / "landing")
    untracked.write.parquet(f"{landing}/comment_listing.parquet")
    store = TableStore(spark, str(tmp_path / "store"))
    sc, lex = tables.comment_scores(spark, folder), tables.lexicon(spark, folder)
    got = scores.stream_score(spark, landing, stored, sc, comm, lex, store, 1)
    merged = stream_ingest.stream_ingest(spark, landing, stored, comm, "comment", store, 1)
    assert merged.count() == stored.count()
    assert got.count() > 0


def _split(df, parts):
    tagged = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    return [tagged.filter(F.col("_p") == i).drop("_p") for i in range(parts)]


def test_trend_batches_replayed_after_a_stop(spark, tmp_path):
    s = tables.post_scores(spark, data_dir("sf0.01"))
    store = TableStore(spark, str(tmp_path / "store"))
    for i, part in enumerate(_split(s, 2)):
        scores.trend_batch(store, part, f"b{i}")
        scores.trend_batch(store, part, f"b{i}")  # the same batch again, as after a restart
    got = scores.trend_tables(store)[1].read().drop("day").collect()
    want = trends.trend_rows(s, "post").collect()
    assert _no_uuid(got, {"uuid"}) == _no_uuid(want, {"uuid"})


def test_earlier_sightings_move_a_comment_in_any_order(spark, tmp_path):
    # Comments made up for the test: seen again earlier, elsewhere, without a time, and twice alike.
    seen = [("a", 1000.9, "X"), ("a", 200.0, "Y"), ("b", 700.0, "Y"), ("b", 700.0, "X"), ("b", 700.0, "X"), ("c", None, "X"), ("a", 1900.0, "X")]
    blank = {f.name: None for f in schemas.COMMENT_LISTING}
    rows = [{**blank, "id": i, "created_utc": t, "subreddit": {"display_name": c}} for i, t, c in seen]
    for name, order in (("one", rows), ("other", rows[::-1])):
        landing, store = str(tmp_path / name), TableStore(spark, str(tmp_path / f"{name}-store"))
        for row in order:  # One file and one run of the job each, so the state survives restarts.
            spark.createDataFrame([row], schemas.COMMENT_LISTING).write.mode("append").parquet(f"{landing}/comment_listing.parquet")
            got = activity.stream_activity_windows(spark, landing, store)
        assert sorted((r.subreddit, r.window_start.minute, r.n_comments) for r in got.collect()) == [("X", 10, 1), ("Y", 0, 1)]


def test_ingest_rewrites_only_the_days_of_a_batch(spark, tmp_path):
    folder = data_dir("sf0.01")
    listing, stored, comm = tables.post_listing(spark, folder), tables.posts(spark, folder), tables.communities(spark, folder)
    landing, root = str(tmp_path / "landing"), tmp_path / "store"
    listing.limit(0).write.parquet(f"{landing}/post_listing.parquet")
    store = TableStore(spark, str(root))
    stream_ingest.stream_ingest(spark, landing, stored, comm, "post", store)
    table = root / stream_ingest.merged_table(store, "post").name
    before = set(table.rglob("*.parquet"))
    day = listing.filter((F.col("created_utc") >= 1772323200) & (F.col("created_utc") < 1772409600))
    day.write.mode("append").parquet(f"{landing}/post_listing.parquet")
    got = stream_ingest.stream_ingest(spark, landing, stored, comm, "post", store)
    assert {p.parent.name for p in before ^ set(table.rglob("*.parquet"))} == {"day=2026-03-01"}
    assert got.filter(F.col("day") != F.to_date("api_timestamp")).isEmpty()


def test_streaming_jobs_keep_their_own_progress(spark, tmp_path):
    folder = data_dir("sf0.01")
    listing, stored, comm = tables.comment_listing(spark, folder), tables.comments(spark, folder), tables.communities(spark, folder)
    sc, lex = tables.comment_scores(spark, folder), tables.lexicon(spark, folder)
    landing = str(tmp_path / "landing")
    _land(spark, listing, landing, "comment_listing", 2)
    store = TableStore(spark, str(tmp_path / "store"))
    stream_ingest.stream_ingest(spark, landing, stored, comm, "comment", store, 1)
    got = scores.stream_score(spark, landing, stored, sc, comm, lex, store, 1).collect()
    batch = TableStore(spark, str(tmp_path / "batch"))
    merged = ingest.ingest_job(batch, listing, stored, comm, "comment")
    want = trends.scoring_job(batch, merged, sc, lex, "comment").collect()
    assert _no_uuid(got, {"comment_uid"}) == _no_uuid(want, {"comment_uid"})


def _comment(community, second, run, body):
    """A comment listing row made up for the test."""
    row = {f.name: None for f in schemas.COMMENT_LISTING}
    return row | {"run_id": run, "listing_pos": 1, "id": f"{community}{second}", "subreddit": {"display_name": community}, "created_utc": float(second), "body": body}


def test_one_shuffle_groups_stored_rows_and_lays_out_their_days(spark, tmp_path):
    stored = tables.comments(spark, data_dir("sf0.001"))
    table = stream_ingest.merged_table(TableStore(spark, str(tmp_path / "store")), "comment")
    writes = ingest.stored_writes(stored, "comment").withColumn(stream_ingest.WRITTEN, F.lit(False))
    merged = stream_ingest.merged_by_time(table, writes, "comment")
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    # A row whose values all come from one write carries that write's order once.
    assert merged.filter(F.col("_seq__body").isNotNull()).isEmpty()


def test_rows_a_batch_wrote_are_found_without_a_join(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    comm = spark.createDataFrame([("a", True)], schemas.COMMUNITIES)
    for tag, rows, want in (
        ("b0", [_comment("a", 100, 5, "one"), _comment("a", 200, 5, "two")], [(100, "one"), (200, "two")]),
        ("b1", [_comment("a", 200, 6, None), _comment("a", 300, 6, "three")], [(200, "two"), (300, "three")]),
        ("b2", [_comment("a", 100, 4, "older")], [(100, "one")]),
    ):
        for _ in range(2):  # The second time as after a restart.
            batch = spark.createDataFrame(rows, schemas.COMMENT_LISTING)
            written = stream_ingest.merge_batch(store, batch, comm, "comment", tag, written=True)
            assert sorted((r.s, r.body) for r in written.select(F.unix_seconds("api_timestamp").alias("s"), "body").collect()) == want
        plan = written._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and "Exchange" not in plan
