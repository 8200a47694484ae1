"""Erasing what authors have deleted on the site.

The listing merge keeps a stored author or text when a later page leaves it
out, so a deletion never reaches the stored tables by itself. This job looks at
the latest fetch of every listed item and clears the names and texts that are
gone there, together with the scores made from those texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.plans import tables
from threadlens.plans.storage import new_run
from threadlens.sources.store import TableStore

# What the site shows in place of a deleted name, and of a deleted text.
GONE_AUTHOR, GONE_TEXTS = "[deleted]", ("[deleted]", "[removed]")
TEXTS = {"post": "selftext", "comment": "body"}


def deletions(listing: DataFrame, text: str) -> DataFrame:
    """``(id, author_gone, text_gone)`` of the items that lack either in any row of their latest run."""

    def in_latest_run(gone: Column) -> Column:
        # The run in the upper bits, the mark in the lowest: the greatest value has the latest run's mark, if any row has it.
        return F.max(F.shiftleft("run_id", 1) + F.coalesce(gone, F.lit(False)).cast("long")).bitwiseAND(1) == 1

    found = listing.groupBy("id").agg(
        in_latest_run(F.col("author.name").isNull()).alias("author_gone"),
        in_latest_run(F.col(text).isin(*GONE_TEXTS)).alias("text_gone"),
    )
    return found.filter("author_gone OR text_gone")


def with_due_fields(stored: DataFrame, gone: DataFrame, text: str) -> DataFrame:
    """``stored`` with ``erase_author`` and ``erase_text``: whether a row still holds what is gone."""
    own = gone.withColumnRenamed("id", "_gone_id")
    joined = stored.join(own, stored["id"] == own["_gone_id"], "left")
    author = F.col("author_gone") & F.col("author").isNotNull() & (F.col("author") != GONE_AUTHOR)
    body = F.col("text_gone") & F.col(text).isNotNull() & ~F.col(text).isin(*GONE_TEXTS)
    return joined.select(
        *stored.columns, F.coalesce(author, F.lit(False)).alias("erase_author"), F.coalesce(body, F.lit(False)).alias("erase_text")
    )


def erase_job(run: TableStore, stored: dict[str, DataFrame], listings: dict[str, DataFrame], comment_scores: DataFrame) -> DataFrame:
    """Write both tables without what is gone, and the comment scores without those of erased texts; return what was erased.

    ``stored`` and ``listings`` hold the tables of ``post`` and ``comment``. Every
    step is written once to ``run``, from tables that the job does not change,
    so a run that stopped anywhere ends with the same tables. Deletions are few:
    a stored table is read in place, and only ids are compared.
    """
    due = {}
    for kind, text in TEXTS.items():
        gone = run.once(f"{kind}_deletions", lambda: deletions(listings[kind], text))
        due[kind] = with_due_fields(stored[kind], gone, text)

    def report() -> DataFrame:
        columns = ["uuid", "id", "subreddit", "api_timestamp", "erase_author", "erase_text"]
        parts = [due[kind].filter("erase_author OR erase_text").select(F.lit(kind).alias("kind"), *columns) for kind in TEXTS]
        return parts[0].unionByName(parts[1])

    erased = run.once("erased", report)
    for kind, text in TEXTS.items():
        kept = {"author": F.when(~F.col("erase_author"), F.col("author")), text: F.when(~F.col("erase_text"), F.col(text))}
        run.once(f"{kind}s", lambda: due[kind].withColumns(kept).select(*stored[kind].columns))
    texts = erased.filter("kind = 'comment' AND erase_text").select(F.col("uuid").alias("comment_uid"))
    run.once("comment_scores", lambda: comment_scores.join(texts, "comment_uid", "left_anti").select(*comment_scores.columns))
    return erased


def erase_deleted_content(spark: SparkSession, d: str) -> DataFrame:
    """Clear deleted author names and texts from the stored tables; one row per stored row that held any."""
    stored = {"post": tables.posts(spark, d), "comment": tables.comments(spark, d)}
    listings = {"post": tables.post_listing(spark, d), "comment": tables.comment_listing(spark, d)}
    return erase_job(new_run(spark, d, "erasure"), stored, listings, tables.comment_scores(spark, d))


# Reference SQL (DuckDB): the rows that are due.
_DUE_SQL = """
SELECT '{kind}' AS kind, uuid, s.id, subreddit, api_timestamp,
       author_gone AND author IS NOT NULL AND author <> '[deleted]' AS erase_author,
       text_gone AND {text} IS NOT NULL AND {text} NOT IN ('[deleted]', '[removed]') AS erase_text
FROM forum_{kind}s s JOIN (
  SELECT id, bool_or(author IS NULL OR struct_extract(author, 'name') IS NULL) AS author_gone,
         coalesce(bool_or({text} IN ('[deleted]', '[removed]')), false) AS text_gone
  FROM {kind}_listing l WHERE run_id = (SELECT max(run_id) FROM {kind}_listing m WHERE m.id = l.id) GROUP BY id) g ON g.id = s.id
"""
ERASE_DELETED_CONTENT_SQL = "SELECT * FROM ({} UNION ALL {}) WHERE erase_author OR erase_text".format(
    _DUE_SQL.format(kind="post", text="selftext"), _DUE_SQL.format(kind="comment", text="body")
)
