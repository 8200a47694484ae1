"""What communities link to, and whose posts draw answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators.influence import influence
from threadlens.plans import tables

GONE = "[deleted]"
SPACE = r"\x09-\x0d\x1c-\x20"
# A link up to the next white space; its site, still with www., is the group.
LINK = rf"(?i)(?:https?://|(?=www\.))([a-z0-9.-]*+)[^{SPACE}]*+"


def linked_sites(text: Column | str) -> Column:
    """The site of every link in ``text``, from left to right; null texts have none."""
    found = F.transform(F.regexp_extract_all(text, F.lit(LINK)), lambda s: F.rtrim(F.regexp_replace(F.lower(s), r"\Awww\.", ""), F.lit(".")))
    return F.coalesce(F.filter(found, lambda s: s != ""), F.array().cast("array<string>"))


def named(author: str) -> Column:
    """The author's name, or null where there is none or it was deleted."""
    return F.when(F.col(author) != GONE, F.col(author))


def site_counts(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per community and site, the posts and comments that link to it and their authors.

    A post's ``url`` is left out where it is the post's own page.
    """
    own_page = F.coalesce(F.contains("url", F.concat(F.lit("/comments/"), F.col("id"), F.lit("/"))), F.lit(False))
    in_posts = F.concat(linked_sites(F.when(~own_page, F.col("url"))), linked_sites(F.col("selftext")))
    parts = [
        rows.select("subreddit", named("author").alias("author"), "api_timestamp", F.lit(is_post).alias("post"), F.explode(F.array_distinct(sites)).alias("site"))
        for rows, is_post, sites in ((posts, 1, in_posts), (comments, 0, linked_sites(F.col("body"))))
    ]
    return parts[0].unionByName(parts[1]).groupBy("subreddit", "site").agg(
        F.sum("post").cast("long").alias("n_posts"),
        F.sum(1 - F.col("post")).cast("long").alias("n_comments"),
        F.count_distinct("author").alias("n_authors"),
        F.min("api_timestamp").alias("first_linked_at"),
    )


def linked_sites_by_subreddit(spark: SparkSession, d: str) -> DataFrame:
    """Web sites that each community links to in posts and comments."""
    return site_counts(tables.posts(spark, d), tables.comments(spark, d))


def answers(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """``(source, target)``: an author who commented on a post of another, each pair once."""
    # Repeated comments of one author under one post are merged before the join.
    by = comments.select(named("author").alias("source"), "submission_id").dropna().distinct()
    on = posts.select(F.col("id").alias("submission_id"), named("author").alias("target")).dropna().distinct()
    return by.join(on, "submission_id").filter("source != target").select("source", "target").distinct()


def author_influence(spark: SparkSession, d: str) -> DataFrame:
    """Authors by how much they are answered by authors who are much answered themselves."""
    found = influence(answers(tables.posts(spark, d), tables.comments(spark, d)))
    return found.select(F.col("node").alias("author"), F.col("given").alias("answers"), F.col("received").alias("answered_by"), "influence")


# Reference SQL (DuckDB).
LINKED_SITES_BY_SUBREDDIT_SQL = r"""
WITH texts AS (
  SELECT 'p' || uuid AS row_id, subreddit, author, api_timestamp, url AS text FROM forum_posts
  WHERE NOT coalesce(contains(url, '/comments/' || id || '/'), false)
  UNION ALL SELECT 'p' || uuid, subreddit, author, api_timestamp, selftext FROM forum_posts
  UNION ALL SELECT 'c' || uuid, subreddit, author, api_timestamp, body FROM forum_comments),
links AS (
  SELECT * EXCLUDE text, unnest(regexp_extract_all(text, '(?i)(https?://|www\.)[^\x09-\x0d\x1c-\x20]*')) AS link FROM texts),
sites AS (
  SELECT *, rtrim(regexp_replace(lower(regexp_extract(link, '^([hH][tT][tT][pP][sS]?://)?([A-Za-z0-9.-]*)', 2)), '^www\.', ''), '.') AS site FROM links)
SELECT subreddit, site, count(DISTINCT row_id) FILTER (row_id LIKE 'p%') AS n_posts, count(DISTINCT row_id) FILTER (row_id LIKE 'c%') AS n_comments,
       count(DISTINCT author) FILTER (author <> '[deleted]') AS n_authors, min(api_timestamp) AS first_linked_at
FROM sites WHERE site <> '' GROUP BY subreddit, site
"""
