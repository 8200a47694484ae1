"""Readers, landed formats and the versioned store."""

from __future__ import annotations

import csv
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from threadlens import schemas
from threadlens.plans import tables, trends
from threadlens.sources.readers import keyed_table, read_archive, read_comment_listing, read_post_listing
from threadlens.sources.store import DayTable, TableStore


def test_json_listing_round_trip(spark, tmp_path):
    folder = data_dir("sf0.01")
    for name, reader in (("post_listing", read_post_listing), ("comment_listing", read_comment_listing)):
        src = reader(spark, folder)
        src.write.json(str(tmp_path / name))
        back = reader(spark, str(tmp_path), name, fmt="json")
        assert back.schema == src.schema
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))


def test_csv_archive_keeps_quoted_line_breaks(spark, tmp_path):
    # Rows made up for the test: a body with a line break, a comma and doubled quotes.
    rows = [
        ["id", "num_comments", "author", "title", "post", "subreddit", "score", "created_timestamp", "full_link"],
        ["a1", "3", "ann", "t1", 'line one\nline "two", end', "DataTalk", "12.0", "1686009600", "https://x.io/a1"],
        ["a2", "NA", "", "t2", "", "StatsHelp", "-4", "unknown", ""],
    ]
    path = tmp_path / "export"
    os.makedirs(path)
    with open(path / "part.csv", "w", newline="", encoding="utf-8") as fh:
        csv.writer(fh, quoting=csv.QUOTE_MINIMAL).writerows(rows)
    got = read_archive(spark, str(tmp_path), "export", fmt="csv").orderBy("id").collect()
    assert len(got) == 2
    assert got[0].post == 'line one\nline "two", end'
    assert got[1].num_comments == "NA" and got[1].author == "" and got[1].created_timestamp == "unknown"


def test_parquet_archive_equals_csv_export(spark, tmp_path):
    folder = data_dir("sf0.01")
    src = read_archive(spark, folder)
    (
        src.write.option("header", True)
        .option("escape", '"')
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(str(tmp_path / "export"))
    )
    back = read_archive(spark, str(tmp_path), "export", fmt="csv")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))


def test_absent_keyed_table_reads_empty(spark, tmp_path):
    df = keyed_table(spark, str(tmp_path), "post_scores", "posts_sentiment_score")
    assert df.count() == 0 and df.schema == schemas.POST_SCORES


def test_first_scoring_run_starts_from_empty_scores(spark, tmp_path):
    folder = data_dir("sf0.01")
    empty = keyed_table(spark, str(tmp_path), "post_scores", "posts_sentiment_score")
    store = TableStore(spark, str(tmp_path / "store"))
    out = trends.scoring_job(store, tables.posts(spark, folder), empty, tables.lexicon(spark, folder), "post")
    titled = tables.posts(spark, folder).filter(F.col("title").isNotNull()).count()
    assert out.count() == titled


def test_store_switches_only_on_success(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.write("t", spark.range(3))
    bad = spark.range(5).select((F.lit(1) / (F.col("id") - 3)).cast("int").alias("id"))
    with pytest.raises(Exception):
        store.write("t", bad)  # division by zero under ANSI mode fails the job
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]
    store.write("t", spark.range(4))
    assert store.read("t").count() == 4


def test_table_is_made_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    assert store.once("t", lambda: spark.range(2)).count() == 2
    assert store.once("t", lambda: spark.range(9)).count() == 2


def _day_rows(spark, rows):
    return spark.createDataFrame(rows, "id int, at string").select("id", F.col("at").cast("timestamp").alias("at"))


def test_only_touched_days_are_rewritten(spark, tmp_path):
    table = DayTable(TableStore(spark, str(tmp_path / "store")), "t", "at")
    assert not table.started() and table.read() is None
    table.replace_days("a", lambda: _day_rows(spark, [(1, "2026-01-01 23:59:59"), (2, "2026-01-02 00:00:00"), (3, "2026-01-03 05:00:00")]))
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "store" / "t").rglob("*.parquet")}
    new = _day_rows(spark, [(4, "2026-01-02 10:00:00"), (5, "2026-01-04 10:00:00")])
    table.replace_days("b", lambda: new)
    assert sorted(r.id for r in table.read().collect()) == [1, 3, 4, 5]
    assert [r.id for r in table.read(table.days(new)).orderBy("id").collect()] == [4, 5]
    kept = {p: p.stat().st_mtime_ns for p in (tmp_path / "store" / "t").rglob("*.parquet") if p in before}
    assert kept == {p: t for p, t in before.items() if "day=2026-01-02" not in str(p)}
    assert not list((tmp_path / "store" / "t_batches").rglob("*.parquet"))


def test_first_write_is_written_once_and_made_again_after_a_stop(spark, tmp_path):
    table = DayTable(TableStore(spark, str(tmp_path / "store")), "t", "at")
    # As a stop leaves it: one day is there, the mark of a complete write is not.
    _day_rows(spark, [(9, "2026-01-09 01:00:00")]).withColumn("day", F.to_date("at")).write.partitionBy("day").parquet(table.path)
    (tmp_path / "store" / "t" / "_SUCCESS").unlink()
    assert table.read() is None
    table.replace_days("a", lambda: _day_rows(spark, [(1, "2026-01-01 01:00:00")]))
    assert [r.id for r in table.read().collect()] == [1]
    assert not (tmp_path / "store" / "t_batches").exists()


def test_stop_while_days_are_replaced_loses_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    table = DayTable(store, "t", "at")
    rows = _day_rows(spark, [(1, "2026-01-01 01:00:00"), (2, "2026-01-02 01:00:00")])
    table.replace_days("a", lambda: rows)
    # As a stop leaves it: the batch is written apart, and the first day's old folder is gone already.
    store.write("t_batches/b", rows.withColumn("id", F.col("id") + 10).withColumn("day", F.to_date("at")))
    shutil.rmtree(tmp_path / "store" / "t" / "day=2026-01-01")
    again = DayTable(TableStore(spark, store.root), "t", "at")
    again.replace_days("b", lambda: pytest.fail("the batch is whole already"))
    assert sorted(r.id for r in again.read().collect()) == [11, 12]
