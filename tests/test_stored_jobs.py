"""Jobs that write several tables: whole results, a second run, and a stop at any point."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from threadlens import schemas
from threadlens.plans import erasure, ingest, landing, rescoring, tables, trends
from threadlens.sources.store import TableStore


class Stopped(Exception):
    pass


class StoppingStore(TableStore):
    """Stops the job before its write number ``after`` + 1."""

    def __init__(self, spark, root, after):
        super().__init__(spark, root)
        self.left = after

    def write(self, table, df):
        if self.left == 0:
            raise Stopped
        self.left -= 1
        return super().write(table, df)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


SIX = ["posts", "comments", "posts_sentiment_score", "comments_sentiment_score", "posts_sentiment_score_avg", "comments_sentiment_score_avg"]


def landing_inputs(spark, folder):
    return {
        "post": landing.Inputs(tables.post_listing(spark, folder), tables.posts(spark, folder), tables.post_scores(spark, folder)),
        "comment": landing.Inputs(tables.comment_listing(spark, folder), tables.comments(spark, folder), tables.comment_scores(spark, folder)),
    }


def test_landing_run_equals_its_steps_survives_stops_and_repeats(spark, tmp_path):
    folder = data_dir("sf0.001")
    comm, lexicon, inputs = tables.communities(spark, folder), tables.lexicon(spark, folder), landing_inputs(spark, folder)
    whole = TableStore(spark, str(tmp_path / "whole"))
    got = rows(landing.landing_job(whole, inputs, comm, lexicon))

    steps, want = TableStore(spark, str(tmp_path / "steps")), []
    for kind, own in inputs.items():
        merged = ingest.ingest_job(steps, own.listing, own.stored, comm, kind)
        scores = trends.scoring_job(steps, merged, own.scores, lexicon, kind)
        want += [(kind, r.subreddit, r.ingest_timestamp, r.sentiment_score_avg) for r in trends.refresh_job(steps, scores, kind).collect()]
    assert got == sorted(want, key=repr)

    for after in (2, 4, 8):
        root = str(tmp_path / f"stopped-{after}")
        with pytest.raises(Stopped):
            landing.landing_job(StoppingStore(spark, root, after), inputs, comm, lexicon)
        again = TableStore(spark, root)
        assert rows(landing.landing_job(again, inputs, comm, lexicon)) == got
        assert all(rows(again.read(t)) == rows(whole.read(t)) for t in SIX)

    own = {
        kind: landing.Inputs(inputs[kind].listing, *(whole.read(f"{kind}s{end}") for end in ("", "_sentiment_score", "_sentiment_score_avg")))
        for kind in inputs
    }
    second = TableStore(spark, str(tmp_path / "second"))
    assert rows(landing.landing_job(second, own, comm, lexicon)) == got
    assert all(rows(second.read(t)) == rows(whole.read(t)) for t in SIX[:4])


def erase_inputs(spark, folder):
    stored = {"post": tables.posts(spark, folder), "comment": tables.comments(spark, folder)}
    return stored, {"post": tables.post_listing(spark, folder), "comment": tables.comment_listing(spark, folder)}, tables.comment_scores(spark, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_erasure_clears_what_is_due_and_nothing_else(spark, tmp_path, scale):
    stored, listings, scores = erase_inputs(spark, data_dir(scale))
    run = TableStore(spark, str(tmp_path / "run"))
    due = {(r.kind, r.uuid): r for r in erasure.erase_job(run, stored, listings, scores).collect()}
    assert due
    for kind, text in erasure.TEXTS.items():
        want = []
        for row in stored[kind].collect():
            row, found = row.asDict(), due.get((kind, row.uuid))
            if found and found.erase_author:
                row["author"] = None
            if found and found.erase_text:
                row[text] = None
            want.append(tuple(row.values()))
        assert rows(run.read(f"{kind}s")) == sorted(want, key=repr)
    gone = {uuid for (kind, uuid), r in due.items() if kind == "comment" and r.erase_text}
    assert rows(run.read("comment_scores")) == sorted((tuple(r) for r in scores.collect() if r.comment_uid not in gone), key=repr)

    after = {"post": run.read("posts"), "comment": run.read("comments")}
    assert erasure.erase_job(TableStore(spark, str(tmp_path / "second")), after, listings, run.read("comment_scores")).count() == 0


def test_erasure_goes_on_after_a_stop(spark, tmp_path):
    stored, listings, scores = erase_inputs(spark, data_dir("sf0.001"))
    whole = TableStore(spark, str(tmp_path / "whole"))
    want = rows(erasure.erase_job(whole, stored, listings, scores))
    for after in range(6):
        root = str(tmp_path / f"stopped-{after}")
        with pytest.raises(Stopped):
            erasure.erase_job(StoppingStore(spark, root, after), stored, listings, scores)
        again = TableStore(spark, root)
        assert rows(erasure.erase_job(again, stored, listings, scores)) == want
        assert all(rows(again.read(t)) == rows(whole.read(t)) for t in ("posts", "comments", "comment_scores"))


def test_only_the_latest_run_tells_what_is_gone(spark):
    # Listing rows made up for the test: (id, run, author, text).
    seen = [
        ("back", 1, None, "[deleted]"), ("back", 2, "ann", "hello"), ("gone", 1, "bo", "hi"), ("gone", 2, None, "hi"), ("gone", 2, "bo", "[removed]"),
        ("kept", 3, "cy", None), ("like", 1, "di", "[deleted] by me"),
    ]
    blank = {f.name: None for f in schemas.COMMENT_LISTING}
    listing = spark.createDataFrame(
        [{**blank, "id": i, "run_id": r, "author": a and {"name": a}, "body": t} for i, r, a, t in seen], schemas.COMMENT_LISTING
    )
    assert rows(erasure.deletions(listing, "body")) == [("gone", True, True)]
    assert erasure.deletions(listing.filter(F.col("id") == "kept"), "body").isEmpty()


def test_rescoring_leaves_no_old_score_survives_stops_and_repeats(spark, tmp_path):
    folder = data_dir("sf0.001")
    items = {"post": tables.posts(spark, folder), "comment": tables.comments(spark, folder)}
    old = {"post": tables.post_scores(spark, folder), "comment": tables.comment_scores(spark, folder)}
    lexicon = tables.lexicon(spark, folder)
    whole = TableStore(spark, str(tmp_path / "whole"))
    got = rescoring.rescore_job(whole, items, old, lexicon).collect()

    new = {(r.kind, r.uuid): r for r in got}
    assert len(new) == len(got)
    for kind, k in trends.KINDS.items():
        texts = {r.uuid for r in items[kind].collect() if r[k["text"]] is not None}
        before = {r[k["uid"]]: r.sentiment_score_title for r in old[kind].collect()}
        assert {uuid for own, uuid in new if own == kind} == texts
        assert all(new[kind, uuid].old_score == before.get(uuid) for uuid in texts)
        # Scored from nothing by the scheduled job, the texts get the same scores.
        fresh = trends.score_items(items[kind].filter(F.col(k["text"]).isNotNull()), k["text"], k["uid"], lexicon)
        assert rows(whole.read(k["score_table"])) == rows(fresh)
        for r in (r for r in got if r.kind == kind):
            near = [o.new_score for o in got if o.kind == kind and o.subreddit == r.subreddit and 0 <= (r.ingest_timestamp - o.ingest_timestamp).total_seconds() <= 18_000]
            assert r.sentiment_score_avg == pytest.approx(sum(near) / len(near), abs=1e-6)

    for after in (1, 3):
        root = str(tmp_path / f"stopped-{after}")
        with pytest.raises(Stopped):
            rescoring.rescore_job(StoppingStore(spark, root, after), items, old, lexicon)
        again = TableStore(spark, root)
        assert rows(rescoring.rescore_job(again, items, old, lexicon)) == rows(spark.createDataFrame(got))
        assert all(rows(again.read(t)) == rows(whole.read(t)) for t in SIX[2:])

    own = {kind: whole.read(k["score_table"]) for kind, k in trends.KINDS.items()}
    second = rescoring.rescore_job(TableStore(spark, str(tmp_path / "second")), items, own, lexicon).collect()
    assert all(r.old_score == r.new_score == new[r.kind, r.uuid].new_score for r in second) and len(second) == len(got)
