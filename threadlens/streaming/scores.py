"""Streaming scoring and trends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens import schemas
from threadlens.operators.merge import computed_keys, latest_per_key
from threadlens.plans import tables, trends
from threadlens.plans.storage import store_for
from threadlens.settings import ensure_checkpoint_dir
from threadlens.sources.readers import stream_listing
from threadlens.sources.store import DAY, DayTable, TableStore
from threadlens.streaming import ingest as stream_ingest_mod
from threadlens.streaming.runner import run_available


def trend_tables(store: TableStore) -> tuple[DayTable, DayTable]:
    """The post scores that have streamed in, and their trailing averages."""
    return DayTable(store, "post_scores_by_day", "api_timestamp"), DayTable(store, "post_averages_by_day", "ingest_timestamp")


def around(days: list[dt.date]) -> list[dt.date]:
    """``days`` and their neighbours: a five-hour average reaches no further."""
    return sorted({d + dt.timedelta(days=n) for d in days for n in (-1, 0, 1)})


def trend_batch(store: TableStore, batch: DataFrame, tag: str) -> None:
    """Upsert a batch of score rows, then the averages they can change: those up to five hours after them."""
    scores, averages = trend_tables(store)
    rows = batch.select(*schemas.POST_SCORES.fieldNames())
    days = scores.days(rows)
    if not days:
        return

    def upserted() -> DataFrame:
        current = scores.read(days)
        current = store.spark.createDataFrame([], schemas.POST_SCORES) if current is None else current.drop(DAY)
        return scores.by_time(trends.upsert_scores(current, rows))

    scores.replace_days(tag, upserted)
    written = computed_keys(rows.select(*trends.SCORE_KEY).distinct())
    near = scores.read(around(days)).drop(DAY)
    # Every written row counts as changed, so that a batch that runs again leaves the same averages.
    changed = trends.changed_trend_rows(near, near.limit(0), "post", written).select(*schemas.SCORE_AVERAGES.fieldNames())

    def replaced() -> DataFrame:
        new = computed_keys(changed)
        current = averages.read(averages.days(new))
        return averages.by_time(new if current is None else trends.replace_by_key(current.drop(DAY), new, trends.AVG_KEY))

    averages.replace_days(tag, replaced)


def stream_trends(
    spark: SparkSession, landing_dir: str, store: TableStore, name: str = "post_scores", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the trailing five-hour post sentiment current as score files land, late rows included."""
    stream = stream_listing(spark, landing_dir, name, schemas.POST_SCORES, max_files_per_trigger=max_files_per_trigger)
    averages = trend_tables(store)[1]
    run_available(stream, lambda batch, epoch: trend_batch(store, batch, f"b{epoch}"), f"{store.root}/_checkpoints/{averages.name}")
    final = averages.read()
    return spark.createDataFrame([], schemas.SCORE_AVERAGES) if final is None else final.drop(DAY)


def stream_post_trends(spark: SparkSession, d: str) -> DataFrame:
    """Trailing five-hour post sentiment kept current as score rows stream in."""
    return stream_trends(spark, d, store_for(spark, d))


def stream_score(
    spark: SparkSession,
    landing_dir: str,
    stored: DataFrame,
    scores: DataFrame,
    communities: DataFrame,
    lexicon: DataFrame,
    store: TableStore,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge comment listings as they land and score the comments each batch writes."""
    table = DayTable(store, "comment_scores_by_day", "api_timestamp")
    if not table.started():
        # Stored comments not yet scored are due before any listing arrives.
        table.replace_days(
            "seed", lambda: table.by_time(trends.upsert_scores(scores, trends.new_scores(stored, scores, lexicon, "comment")))
        )

    def on_batch(written: DataFrame | None, epoch: int) -> None:
        if written is None:
            return
        new = trends.score_items(written.filter(F.col("body").isNotNull()), "body", "comment_uid", lexicon)
        days = table.days(written)

        def replaced() -> DataFrame:
            ensure_checkpoint_dir(spark)
            both = new.checkpoint().withColumn("_new", F.lit(True))  # Dealing out by time reads the scores twice.
            current = table.read(days)
            if current is not None:
                both = current.drop(DAY).withColumn("_new", F.lit(False)).unionByName(both)
            return latest_per_key(table.by_time(both, "subreddit"), trends.SCORE_KEY, F.col("_new")).drop("_new")

        table.replace_days(f"b{epoch}", replaced)

    stream_ingest_mod.stream_ingest(
        spark, landing_dir, stored, communities, "comment", store, max_files_per_trigger, on_batch=on_batch, job="score"
    )
    final = table.read()
    return spark.createDataFrame([], schemas.COMMENT_SCORES) if final is None else final.drop(DAY)


def stream_score_comments(spark: SparkSession, d: str) -> DataFrame:
    """Score comments as their listings land, keeping the comment score table current."""
    return stream_score(
        spark, d, tables.comments(spark, d), tables.comment_scores(spark, d), tables.communities(spark, d),
        tables.lexicon(spark, d), store_for(spark, d),
    )
