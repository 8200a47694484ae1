"""New comments per community in ten-minute windows of creation time, as listings land.

Each comment counts once, in the window of its earliest creation time, with the
community of a row holding it. Structured Streaming keeps every comment's first
sighting as state. A batch that brings an earlier one takes the comment off its
old window and adds it to the new one, so late rows count too. These changes go
to Spark's file sink, which holds each batch's exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from threadlens import schemas
from threadlens.plans.storage import store_for
from threadlens.sources.readers import stream_listing
from threadlens.sources.store import TableStore
from threadlens.streaming.runner import finish

CHANGES = "comment_activity_changes"
CHANGE = "subreddit string, window_start long, change int"
WINDOW_SECONDS = 600
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class FirstSighting(StatefulProcessor):
    """Keeps a comment's earliest creation time and, of the communities seen with it, the least."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.first = handle.getValueState("first", "created long, subreddit string")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        old = tuple(self.first.get()) if self.first.exists() else None
        seen = [(r.created, r.subreddit) for r in rows] + ([old] if old else [])
        new = min(seen, key=lambda s: (s[0], s[1] is not None, s[1] or ""))
        if new == old:
            return
        self.first.update(new)
        for sighting, change in ((old, -1), (new, 1)):
            if sighting:
                yield Row(subreddit=sighting[1], window_start=sighting[0] // WINDOW_SECONDS * WINDOW_SECONDS, change=change)

    def close(self) -> None:
        pass


def stream_activity_windows(
    spark: SparkSession, landing_dir: str, store: TableStore, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Count each comment once, in the window of its earliest creation time, late rows included."""
    stream = stream_listing(spark, landing_dir, "comment_listing", schemas.COMMENT_LISTING, max_files_per_trigger=max_files_per_trigger)
    sightings = stream.filter(F.col("created_utc").isNotNull()).select(
        "id", F.floor("created_utc").alias("created"), F.col("subreddit.display_name").alias("subreddit")
    )
    changes = sightings.groupBy("id").transformWithState(FirstSighting(), CHANGE, "Append", "None")
    path, before = f"{store.root}/{CHANGES}", spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        finish(changes.writeStream.format("parquet").option("path", path), f"{store.root}/_checkpoints/{CHANGES}")
    finally:
        spark.conf.set(STATE_STORE, before)
    counts = spark.read.schema(CHANGE).parquet(path).groupBy("subreddit", "window_start").agg(F.sum("change").alias("n_comments"))
    start = F.timestamp_seconds("window_start")
    return counts.filter("n_comments > 0").select(
        "subreddit", start.alias("window_start"), F.timestamp_seconds(F.col("window_start") + WINDOW_SECONDS).alias("window_end"), "n_comments"
    )


def stream_comment_activity_windows(spark: SparkSession, d: str) -> DataFrame:
    """New comments per community in ten-minute windows as comment listings land."""
    return stream_activity_windows(spark, d, store_for(spark, d))
