"""Keyed merges: golden collisions and whole-listing brute force."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from threadlens import schemas
from threadlens.operators.merge import collapse_writes, split_by_written, with_write_seq
from threadlens.plans import archive, ingest, tables
from threadlens.sources.store import TableStore


def test_partial_upsert_golden(spark):
    # Writes made up for the test: (subreddit, second, write order, uuid, id, author, score).
    rows = [
        ("a", 100, 1, "u1", "p1", "ann", 1), ("a", 100, 2, "u2", "p1", None, 5),
        ("a", 200, 1, "u3", "p2", "bo", 2), ("a", 200, 2, "u4", "p3", None, 7),
        ("b", 200, 1, "u5", "p4", "cy", 0),
    ]
    df = spark.createDataFrame(rows, "subreddit string, t int, seq int, uuid string, id string, author string, score int")
    tagged = with_write_seq(df, F.struct(F.col("seq").alias("s")), ["author"])
    got = collapse_writes(tagged, ["subreddit", "t"], ["uuid", "id", "score"], ["author"]).collect()
    got = {(r.subreddit, r.t): (r.uuid, r.id, r.author, r.score) for r in got}
    assert got == {
        ("a", 100): ("u2", "p1", "ann", 5),
        ("a", 200): ("u4", "p3", "bo", 7),
        ("b", 200): ("u5", "p4", "cy", 0),
    }


def _brute_merge(stored, writes, last, keep, cols):
    state = {}
    for row in stored + writes:
        key = (row["subreddit"], row["api_timestamp"])
        cur = state.setdefault(key, {c: None for c in cols})
        cur["subreddit"], cur["api_timestamp"] = key
        for c in last:
            cur[c] = row[c]
        for c in keep:
            if row[c] is not None:
                cur[c] = row[c]
    return state


def _second(epoch):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(epoch))


def _inner(struct, field):
    return None if struct is None else struct[field]


# The stored columns written out by hand: which take the last write, which keep an earlier value, and the newest rows used.
LAST = {"post": ["id", "num_comments", "score", "over_18"], "comment": ["id", "upvotes", "downvotes", "over_18"]}
KEEP = {"post": ["name", "author", "title", "selftext", "url"], "comment": ["name", "author", "body", "permalink", "submission_id"]}
LIMIT = {"post": 2000, "comment": 10000}


def _stored_row(r, kind):
    """A listing row as the stored table has it."""
    row = {"id": r.id, "name": r.name, "author": _inner(r.author, "name"), "over_18": r.over_18, "subreddit": _inner(r.subreddit, "display_name")}
    row |= {"uuid": None, "api_timestamp": _second(r.created_utc)}
    if kind == "post":
        return row | {"title": r.title, "selftext": r.selftext, "url": r.url, "score": r.score, "num_comments": r.num_comments}
    return row | {
        "body": r.body, "permalink": r.permalink, "upvotes": r.ups, "downvotes": r.downs, "submission_id": _inner(r.submission, "id"),
    }


def _listing_writes(spark, folder, kind):
    """Used listing rows in write order, with their run and position."""
    tracked = {r.subreddit for r in spark.read.parquet(f"{folder}/communities.parquet").collect() if r.tracked}
    used = [
        r for r in spark.read.parquet(f"{folder}/{kind}_listing.parquet").collect()
        if r.created_utc is not None and _inner(r.subreddit, "display_name") in tracked and r.listing_pos <= LIMIT[kind]
    ]
    return [_stored_row(r, kind) | {"run_id": r.run_id, "listing_pos": r.listing_pos} for r in sorted(used, key=lambda r: (r.run_id, r.listing_pos))]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("kind", ["post", "comment"])
def test_ingest_matches_sequential_merge(spark, tmp_path, scale, kind):
    folder = data_dir(scale)
    k = ingest.KINDS[kind]
    listing, stored = k["listing"](spark, folder), k["stored"](spark, folder)
    store = TableStore(spark, str(tmp_path / "store"))
    out = ingest.ingest_job(store, listing, stored, tables.communities(spark, folder), kind).collect()
    cols = k["schema"].fieldNames()
    stored_rows = [r.asDict() for r in stored.collect()]
    writes = _listing_writes(spark, folder, kind)
    # Differing rows of one run, position and key have no defined order; their
    # keys are only checked for presence.
    seen, ambiguous = {}, set()
    for w in writes:
        tag = (w["run_id"], w["listing_pos"], w["subreddit"], w["api_timestamp"])
        body = tuple(w[c] for c in cols if c != "uuid")
        if seen.setdefault(tag, body) != body:
            ambiguous.add((w["subreddit"], w["api_timestamp"]))
    want = _brute_merge(stored_rows, writes, ["uuid", *LAST[kind]], KEEP[kind], cols)
    got = {(r.subreddit, r.api_timestamp): r.asDict() for r in out}
    assert len(got) == len(out) == len(want)
    stored_uuids = {r["uuid"] for r in stored_rows}
    written = {(w["subreddit"], w["api_timestamp"]) for w in writes}
    for key, row in want.items():
        g = got[key]
        if key in ambiguous:
            continue
        for c in cols:
            if c != "uuid":
                assert g[c] == row[c], (key, c)
        if key in written:
            assert g["uuid"] not in stored_uuids
        else:
            assert g["uuid"] == row["uuid"]
    again = ingest.ingest_job(store, listing, store.read(k["table"]), tables.communities(spark, folder), kind).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, out))
    assert store.read(f"{k['table']}_quarantine").count() == ingest.rejects(
        listing, tables.communities(spark, folder), k["limit"]
    ).count()


def _given(value):
    return None if value in (None, "", "NA") else value


def _export_row(r):
    """An export row as the stored table has it; None if it is quarantined."""
    numbers = [_given(v) for v in (r.num_comments, r.score, r.created_timestamp)]
    if None in numbers or not _given(r.id) or not _given(r.subreddit):
        return None
    if not all(re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", v, re.ASCII) for v in numbers):
        return None
    comments, score, created = (int(Decimal(v)) for v in numbers)  # Fractions are dropped toward zero.
    return {
        "uuid": None, "id": r.id, "num_comments": comments, "name": None, "author": _given(r.author), "title": _given(r.title),
        "selftext": _given(r.post), "subreddit": r.subreddit, "score": score, "over_18": False, "url": _given(r.full_link),
        "api_timestamp": _second(created),
    }


def _check_archive_load(spark, store, export, stored):
    """Every column of the loaded table against a merge row by row; keys that differing export rows write have no defined winner."""
    out = archive.load_archive_job(store, export, stored)
    writes = [w for w in map(_export_row, export.collect()) if w]
    versions = {}
    for w in writes:
        versions.setdefault((w["subreddit"], w["api_timestamp"]), set()).add(tuple(w.values()))
    old = [r.asDict() for r in stored.collect()]
    last = ["uuid", "id", "num_comments", "author", "title", "score", "over_18", "url"]
    want = _brute_merge(old, writes, last, ["name", "selftext"], out.columns)
    got = {(r.subreddit, r.api_timestamp): r.asDict() for r in out.collect()}
    assert set(got) == set(want) and len(got) == out.count()
    for key, row in want.items():
        if len(versions.get(key, ())) < 2:
            assert {**got[key], "uuid": None} == {**row, "uuid": None}, key
        assert (got[key]["uuid"] == row["uuid"]) == (key not in versions)
    assert not {got[key]["uuid"] for key in versions} & {r["uuid"] for r in old}
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archive_load_matches_sequential_merge(spark, tmp_path, scale):
    folder = data_dir(scale)
    stored, export = tables.posts(spark, folder), tables.post_archive(spark, folder)
    store = TableStore(spark, str(tmp_path / "store"))
    out = _check_archive_load(spark, store, export, stored).collect()
    again = archive.load_archive_job(store, export, stored).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, out), key=repr)


def test_archive_numbers_are_cut_and_missing_fields_are_null(spark, tmp_path):
    # Export rows made up for the test.
    def row(i, score="1", comments="2", created=None, **given):
        return {f: "x" for f in schemas.POST_ARCHIVE.fieldNames()} | {
            "id": f"p{i}", "score": score, "num_comments": comments, "created_timestamp": created or str(1_700_000_000 + i)} | given

    rows = [
        row(1, "1.9999999999", ".7"), row(2, "-1.9999999999", "+3."), row(3, "12.0", created="1700000500.99"), row(4, "NA"), row(5, "1e3"),
        row(6, author="", title="NA", post="", full_link="NA"), row(7, subreddit=""), row(8, "0000000012"), row(9, ""), row(10, "-0.5"),
    ]
    export = spark.createDataFrame(rows, schemas.POST_ARCHIVE)
    stored = tables.posts(spark, data_dir("sf0.001")).limit(0)
    out = _check_archive_load(spark, TableStore(spark, str(tmp_path / "store")), export, stored)
    assert {r.id: (r.score, r.num_comments) for r in out.collect()} == {
        "p1": (1, 0), "p2": (-1, 3), "p3": (12, 2), "p6": (1, 2), "p8": (12, 2), "p10": (0, 2)}


def test_repeated_stored_keys_collapse_to_one_row(spark, tmp_path):
    folder = data_dir("sf0.01")
    stored = tables.posts(spark, folder)
    # A stored table repeating a key (with another uuid and score) still merges to one row per key.
    twin = stored.limit(5).withColumn("uuid", F.concat(F.col("uuid"), F.lit("-twin"))).withColumn("score", F.col("score") + 1)
    doubled = stored.unionByName(twin)
    listing, comm = tables.post_listing(spark, folder), tables.communities(spark, folder)
    out = ingest.ingest_job(TableStore(spark, str(tmp_path / "a")), listing, doubled, comm, "post")
    assert out.count() == out.select("subreddit", "api_timestamp").distinct().count()
    again = ingest.ingest_job(TableStore(spark, str(tmp_path / "b")), listing, doubled.repartition(3), comm, "post")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))
    arch = archive.load_archive_job(TableStore(spark, str(tmp_path / "c")), tables.post_archive(spark, folder), doubled)
    assert arch.count() == arch.select("subreddit", "api_timestamp").distinct().count()


def test_only_written_and_repeated_keys_are_grouped(spark):
    # Keys made up for the test; null is a key like any other.
    stored = spark.createDataFrame(
        [("a", 1, "once"), ("a", 2, "written"), ("b", 1, "twice"), ("b", 1, "twice"), (None, 1, "null, written"), (None, 2, "null")],
        "subreddit string, t int, text string",
    )
    new = spark.createDataFrame([("a", 2), (None, 1), ("c", 9)], "subreddit string, t int")
    rest, hit = split_by_written(stored, new, ["subreddit", "t"])
    assert sorted(r.text for r in rest.collect()) == ["null", "once"]
    assert sorted(r.text for r in hit.collect()) == ["null, written", "twice", "twice", "written"]
    plan = rest._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "Sort" not in plan


def test_listing_ingest_and_archive_load_keep_each_others_rows(spark, tmp_path):
    folder, store = data_dir("sf0.001"), TableStore(spark, str(tmp_path / "store"))
    stored, comm = tables.posts(spark, folder), tables.communities(spark, folder)
    ingested = ingest.ingest_job(store, tables.post_listing(spark, folder), stored, comm, "post")
    archive.load_archive_job(store, tables.post_archive(spark, folder), stored)
    assert store.read("posts").exceptAll(ingested).isEmpty()
    assert store.read("posts").count() == ingested.count()
    both = archive.load_archive_job(store, tables.post_archive(spark, folder), store.read("posts"))
    keys = ["subreddit", "api_timestamp"]
    assert ingested.select(*keys).exceptAll(both.select(*keys)).isEmpty()


def test_archive_load_from_csv_export_equals_parquet(spark, tmp_path):
    from threadlens.sources.readers import read_archive

    folder = data_dir("sf0.01")
    src = read_archive(spark, folder)
    (
        src.write.option("header", True).option("escape", '"').option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(str(tmp_path / "export"))
    )
    csv_archive = read_archive(spark, str(tmp_path), "export", fmt="csv")
    stored = tables.posts(spark, folder)
    a = archive.load_archive_job(TableStore(spark, str(tmp_path / "a")), csv_archive, stored).collect()
    b = archive.load_archive_job(TableStore(spark, str(tmp_path / "b")), src, stored).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_touched_key_merge_equals_full_merge_on_unique_tables(spark, tmp_path):
    folder = data_dir("sf0.01")
    listing, comm = tables.post_listing(spark, folder), tables.communities(spark, folder)
    stored = tables.posts(spark, folder)
    assert stored.count() == stored.select("subreddit", "api_timestamp").distinct().count()
    full = ingest.ingest_job(TableStore(spark, str(tmp_path / "a")), listing, stored, comm, "post").collect()
    touched = ingest.ingest_job(TableStore(spark, str(tmp_path / "b")), listing, stored, comm, "post", stored_unique=True).collect()
    assert sorted(map(tuple, full)) == sorted(map(tuple, touched))


def test_merge_key_is_a_parameter(spark, tmp_path):
    folder = data_dir("sf0.01")
    listing, comm = tables.post_listing(spark, folder), tables.communities(spark, folder)
    stored = tables.posts(spark, folder)
    by_id = ingest.ingest_job(TableStore(spark, str(tmp_path / "a")), listing, stored, comm, "post", key=["id"])
    assert by_id.count() == by_id.select("id").distinct().count()
    used_ids = {r.id for r in ingest.handled(listing, comm, 2000).select("id").collect()}
    assert {r.id for r in by_id.collect()} == {r.id for r in stored.select("id").collect()} | used_ids
