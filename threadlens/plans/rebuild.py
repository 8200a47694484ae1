"""The post table rebuilt by post id.

The stored table has one row per community and second, so a post can have been
overwritten by another of the same second. Here export, stored table and listing
pages are merged once more with the id as key, which brings such posts back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.operators.merge import SEQ, collapse_writes, with_write_seq
from threadlens.plans import archive, ingest, tables
from threadlens.plans.storage import new_run
from threadlens.sources.store import TableStore

LAST = ["num_comments", "score", "over_18"]
KEEP = ["subreddit", "author", "title", "selftext", "url", "api_timestamp"]


def written_at(source: int, number: Column, position: Column, tie: Column) -> Column:
    """A write's place in the order: export, stored table, listing; then by the source's own order."""
    return F.struct(F.lit(source).alias("source"), number.cast("long").alias("number"), position.cast("int").alias("position"), tie.alias("tie"))


def export_writes(export: DataFrame) -> DataFrame:
    """Accepted export rows, those of one id ordered by score as a number, then by all fields as they are given."""
    valid = export.filter(~F.exists(F.array(*[archive.fails(c) for c in archive.CHECKED_FIELDS]), lambda bad: bad))
    # An id has a few rows, so its order costs no more than the merge itself.
    order = Window.partitionBy("id").orderBy(F.col("score").try_cast("decimal(38,18)"), *export.columns)
    placed = valid.withColumn("_place", F.row_number().over(order))
    mapped = archive.mapped_posts(placed, "_place")
    return mapped.withColumn(SEQ, written_at(0, F.col("_place"), F.lit(0), F.lit(""))).drop("_place")


def rebuild_job(run: TableStore, export: DataFrame, stored: DataFrame, listing: DataFrame) -> DataFrame:
    """Write the export rows that don't parse, with the reason, and the rebuilt table; return the latter.

    Listing rows count whatever their community and position, and without a
    creation time too. Votes and marks are those of the last write; other fields
    keep the last value that there was.
    """
    run.once("export_quarantine", lambda: archive.archive_rejects_of(export))
    columns = ["id", *LAST, *KEEP]
    old = stored.withColumn(SEQ, written_at(1, F.unix_micros("api_timestamp"), F.lit(0), F.col("uuid")))
    mapped = {name: column for name, column in ingest.KINDS["post"]["columns"]().items() if name in columns}
    tie = F.hex(F.xxhash64(*listing.columns))
    new = listing.select(*[c.alias(n) for n, c in mapped.items()], written_at(2, F.col("run_id"), F.col("listing_pos"), tie).alias(SEQ))

    def rebuilt() -> DataFrame:
        parts = [(export_writes(export), None), (old, True), (new, None)]
        parts = [rows.select(*columns, F.lit(held).cast("boolean").alias("in_store"), SEQ) for rows, held in parts]
        writes = parts[0].unionByName(parts[1]).unionByName(parts[2])
        keep = [*KEEP, "in_store"]
        merged = collapse_writes(with_write_seq(writes, F.col(SEQ), keep), ["id"], LAST, keep)
        return merged.select(
            "id", "subreddit", "author", "title", "selftext", "url", *LAST, "api_timestamp", F.coalesce("in_store", F.lit(False)).alias("in_store")
        )

    return run.once("posts_by_id", rebuilt)


def rebuild_posts_by_id(spark: SparkSession, d: str) -> DataFrame:
    """One row per post id found in the export, the stored table or the listing pages."""
    run = new_run(spark, d, "rebuild")
    return rebuild_job(run, tables.post_archive(spark, d), tables.posts(spark, d), tables.post_listing(spark, d))


_MICROS = "epoch_us(api_timestamp)"
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_FIELDS = "[id, num_comments, author, title, post, subreddit, score, created_timestamp, full_link]"


def _given(column: str) -> str:
    return f"CASE WHEN {column} NOT IN ('', 'NA') THEN {column} END"


def _whole(column: str, kind: str) -> str:
    return f"CAST(trunc(TRY_CAST({column} AS DECIMAL(38, 9))) AS {kind})"


# Reference SQL (DuckDB). The last value of each field is picked from the writes in their order.
REBUILD_POSTS_BY_ID_SQL = f"""
WITH writes AS (
  SELECT id, subreddit, {_given('author')} AS author, {_given('title')} AS title, {_given('post')} AS selftext, {_given('full_link')} AS url,
         {_whole('num_comments', 'INTEGER')} AS num_comments, {_whole('score', 'INTEGER')} AS score, false AS over_18,
         to_timestamp({_whole('created_timestamp', 'BIGINT')}) AS api_timestamp,
         {{'a': 0, 'b': CAST(score AS DOUBLE), 'c': 0, 'd': {_FIELDS}}} AS seq
  FROM post_archive
  WHERE id NOT IN ('', 'NA') AND subreddit NOT IN ('', 'NA') AND regexp_full_match(created_timestamp, '{_NUMBER}')
    AND regexp_full_match(score, '{_NUMBER}') AND regexp_full_match(num_comments, '{_NUMBER}')
  UNION ALL
  SELECT id, subreddit, author, title, selftext, url, num_comments, score, over_18, api_timestamp,
         {{'a': 1, 'b': CAST({_MICROS} AS DOUBLE), 'c': 0, 'd': [uuid]}} FROM forum_posts
  UNION ALL
  SELECT id, struct_extract(subreddit, 'display_name'), struct_extract(author, 'name'), title, selftext, url, num_comments, score, over_18,
         to_timestamp(trunc(created_utc)), {{'a': 2, 'b': CAST(run_id AS DOUBLE), 'c': listing_pos, 'd': ['']}} FROM post_listing)
SELECT id,
       arg_max(subreddit, seq) FILTER (subreddit IS NOT NULL) AS subreddit, arg_max(author, seq) FILTER (author IS NOT NULL) AS author,
       arg_max(title, seq) FILTER (title IS NOT NULL) AS title, arg_max(selftext, seq) FILTER (selftext IS NOT NULL) AS selftext,
       arg_max(url, seq) FILTER (url IS NOT NULL) AS url, arg_max({{'v': num_comments}}, seq).v AS num_comments,
       arg_max({{'v': score}}, seq).v AS score, arg_max({{'v': over_18}}, seq).v AS over_18,
       arg_max(api_timestamp, seq) FILTER (api_timestamp IS NOT NULL) AS api_timestamp, id IN (SELECT id FROM forum_posts) AS in_store
FROM writes GROUP BY id
"""
