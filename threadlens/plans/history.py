"""How the texts of listed posts and comments changed from fetch to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.plans import tables

ITEM = ["kind", "id"]
ORDER = ["run_id", "listing_pos", "fetched_at", "text"]


def text_versions(seen: DataFrame) -> DataFrame:
    """One row per wording of an item, with the time from which and until which it was seen.

    ``seen`` has ``kind``, ``id`` and the columns of ``ORDER``. A wording that
    comes back after another one is a new version. Both windows share one
    shuffle and one sort; an item has at most a few rows for each ingest run.
    """
    in_order = Window.partitionBy(*ITEM).orderBy(*ORDER)
    before = F.lag("text").over(in_order)
    first = seen.filter("text IS NOT NULL").withColumn("_before", before).filter("_before IS NULL OR text != _before")
    return first.select(
        *ITEM, F.row_number().over(in_order).alias("version"), "text",
        F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_order).alias("valid_to"),
    )


def text_edit_history(spark: SparkSession, d: str) -> DataFrame:
    """Every wording of each listed post body and comment: edits, deletions and restored texts."""
    fetched = ["id", "run_id", "listing_pos", "fetched_at"]
    posts = tables.post_listing(spark, d).select(F.lit("post").alias("kind"), *fetched, F.col("selftext").alias("text"))
    comments = tables.comment_listing(spark, d).select(F.lit("comment").alias("kind"), *fetched, F.col("body").alias("text"))
    return text_versions(posts.unionByName(comments))


# Reference SQL (DuckDB): versions numbered by counting the changes so far.
TEXT_EDIT_HISTORY_SQL = """
WITH seen AS (
  SELECT 'post' AS kind, id, run_id, listing_pos, fetched_at, selftext AS text FROM post_listing WHERE selftext IS NOT NULL
  UNION SELECT 'comment', id, run_id, listing_pos, fetched_at, body FROM comment_listing WHERE body IS NOT NULL),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY kind, id ORDER BY run_id NULLS FIRST, listing_pos NULLS FIRST, fetched_at NULLS FIRST, text) AS place
  FROM seen),
marked AS (
  SELECT a.*, CASE WHEN b.text = a.text THEN 0 ELSE 1 END AS change
  FROM placed a LEFT JOIN placed b ON b.kind = a.kind AND b.id IS NOT DISTINCT FROM a.id AND b.place = a.place - 1),
numbered AS (SELECT *, sum(change) OVER (PARTITION BY kind, id ORDER BY place) AS version FROM marked),
versions AS (SELECT kind, id, version, text, arg_min(fetched_at, place) AS valid_from FROM numbered GROUP BY kind, id, version, text)
SELECT v.kind, v.id, CAST(v.version AS INTEGER) AS version, v.text, v.valid_from, n.valid_from AS valid_to
FROM versions v LEFT JOIN versions n ON n.kind = v.kind AND n.id IS NOT DISTINCT FROM v.id AND n.version = v.version + 1
"""
