"""Streaming listing ingest with the batch ingest's merge rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.plans import ingest, tables
from threadlens.plans.storage import store_for
from threadlens.sources.readers import stream_listing
from threadlens.sources.store import DAY, DayTable, TableStore
from threadlens.streaming.runner import run_available

LISTING_FILES = {"post": "post_listing", "comment": "comment_listing"}
SCHEMAS = {"post": ingest.schemas.POST_LISTING, "comment": ingest.schemas.COMMENT_LISTING}
# Marks the stored rows whose keys the last batch of their day wrote.
WRITTEN = "_written"


def merged_table(store: TableStore, kind: str, job: str = "ingest") -> DayTable:
    """The stored table of one streaming job, with each column's write order; jobs never share tables or progress."""
    return DayTable(store, f"{ingest.KINDS[kind]['table']}_{job}_by_day", "api_timestamp")


def merged_by_time(table: DayTable, writes: DataFrame, kind: str) -> DataFrame:
    """Tagged writes merged to one row per key; one shuffle both groups them and lays them out for the table."""
    return ingest.merge_writes(table.by_time(writes, "subreddit"), kind, more={WRITTEN: F.max(WRITTEN)})


def merge_batch(
    store: TableStore, batch: DataFrame, communities: DataFrame, kind: str, tag: str, job: str = "ingest", written: bool = False
) -> DataFrame | None:
    """Merge one batch of listing rows into the stored table; quarantine its rejects.

    Only the days that the batch's keys fall in are read, merged and rewritten.
    With ``written``, returns the stored rows of the keys that the batch wrote, if any.
    """
    k, table = ingest.KINDS[kind], merged_table(store, kind, job)
    batch = batch.persist()  # Rebuilt from the landed files if an executor is lost.
    classified = ingest.classify(batch, communities, k["limit"])
    used = classified.filter(F.col("reason").isNull()).drop("reason")
    store.once(f"{table.name}_quarantine/{tag}", lambda: ingest.rejects_of(classified))
    writes = ingest.mapped_writes(used, kind)
    days = table.days(writes)

    def merged() -> DataFrame:
        # A key's new writes are combined first, so a key repeated by very many of them fills no task.
        new = ingest.combine_writes(writes, kind).withColumn(WRITTEN, F.lit(True))
        current = table.read(days)
        if current is not None:
            new = current.drop(DAY).withColumn(WRITTEN, F.lit(False)).unionByName(new)
        return merged_by_time(table, new, kind)

    if days:
        table.replace_days(tag, merged)
    batch.unpersist()
    return table.read(days).filter(WRITTEN).drop(DAY, WRITTEN) if written and days else None


def stream_ingest(
    spark: SparkSession,
    landing_dir: str,
    stored: DataFrame,
    communities: DataFrame,
    kind: str,
    store: TableStore,
    max_files_per_trigger: int | None = None,
    on_batch=None,
    fmt: str = "parquet",
    job: str = "ingest",
) -> DataFrame:
    """Merge listing files landing in ``landing_dir`` into the stored table; return it with its ``day``.

    Files are Parquet by default; ``fmt="json"`` reads JSON lines landed under
    ``<landing_dir>/<post_listing|comment_listing>/``.
    """
    table = merged_table(store, kind, job)
    if not table.started():
        first = ingest.stored_writes(stored, kind).withColumn(WRITTEN, F.lit(False))
        table.replace_days("seed", lambda: merged_by_time(table, first, kind))
    stream = stream_listing(
        spark, landing_dir, LISTING_FILES[kind], SCHEMAS[kind], fmt=fmt, max_files_per_trigger=max_files_per_trigger
    )

    def apply_batch(batch: DataFrame, epoch: int) -> None:
        written = merge_batch(store, batch, communities, kind, f"b{epoch}", job, written=on_batch is not None)
        if on_batch is not None:
            on_batch(written, epoch)

    run_available(stream, apply_batch, f"{store.root}/_checkpoints/{table.name}")
    final, columns = table.read(), ingest.KINDS[kind]["schema"].fieldNames()
    if final is None:
        return spark.createDataFrame([], ingest.KINDS[kind]["schema"]).withColumn(DAY, F.lit(None).cast("date"))
    return final.select(*columns, DAY)


def stream_ingest_posts_partitioned(spark: SparkSession, d: str) -> DataFrame:
    """Merge post listing files into a stored post table divided by day, rewriting only the days a batch touches."""
    return stream_ingest(spark, d, tables.posts(spark, d), tables.communities(spark, d), "post", store_for(spark, d))


def stream_ingest_posts(spark: SparkSession, d: str) -> DataFrame:
    """Merge post listing files into the stored post table as they land."""
    return stream_ingest_posts_partitioned(spark, d).drop(DAY)


def stream_ingest_comments(spark: SparkSession, d: str) -> DataFrame:
    """Merge comment listing files into the stored comment table as they land."""
    stored, communities = tables.comments(spark, d), tables.communities(spark, d)
    return stream_ingest(spark, d, stored, communities, "comment", store_for(spark, d)).drop(DAY)
