"""Activity and data-quality reports over the stored post and comment tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.timeparts import calendar_part
from threadlens.operators import profile as P
from threadlens.plans import tables


def count_posts_by_subreddit(spark: SparkSession, d: str) -> DataFrame:
    """Stored posts per community, largest first."""
    return P.count_by(tables.posts(spark, d), "subreddit")


def count_comments_by_subreddit(spark: SparkSession, d: str) -> DataFrame:
    """Stored comments per community, largest first."""
    return P.count_by(tables.comments(spark, d), "subreddit")


def posts_by_year(spark: SparkSession, d: str) -> DataFrame:
    """Stored posts per calendar year of creation."""
    return P.count_by_period(tables.posts(spark, d), "api_timestamp", "year")


def posts_by_month(spark: SparkSession, d: str) -> DataFrame:
    """Stored posts per calendar month, all years merged."""
    return P.count_by_period(tables.posts(spark, d), "api_timestamp", "month")


def posts_by_day_of_month(spark: SparkSession, d: str) -> DataFrame:
    """Stored posts per day of the month, all months merged."""
    return P.count_by_period(tables.posts(spark, d), "api_timestamp", "day_month")


def posts_by_weekday(spark: SparkSession, d: str) -> DataFrame:
    """Stored posts per day of the week, Sunday = 1."""
    return P.count_by_period(tables.posts(spark, d), "api_timestamp", "day_week")


def posts_by_hour(spark: SparkSession, d: str) -> DataFrame:
    """Stored posts per UTC hour of the day."""
    return P.count_by_period(tables.posts(spark, d), "api_timestamp", "hour")


def comments_by_hour(spark: SparkSession, d: str) -> DataFrame:
    """Stored comments per UTC hour of the day."""
    return P.count_by_period(tables.comments(spark, d), "api_timestamp", "hour")


def comment_calendar_counts(spark: SparkSession, d: str) -> DataFrame:
    """Comments per year, month, day of the month and weekday, as (period, value, count), in one pass."""
    parts = [
        F.struct(F.lit(part).alias("period"), calendar_part("api_timestamp", part).cast("int").alias("value"))
        for part in ("year", "month", "day_month", "day_week")
    ]
    return tables.comments(spark, d).select(F.inline(F.array(*parts))).groupBy("period", "value").count()


def comment_upvote_density(spark: SparkSession, d: str) -> DataFrame:
    """Gaussian kernel density of comment upvotes on the fixed grid."""
    return P.kernel_density(spark, tables.comments(spark, d), "upvotes")


def score_density(spark: SparkSession, d: str) -> DataFrame:
    """Gaussian kernel density of post scores on the fixed grid."""
    return P.kernel_density(spark, tables.posts(spark, d), "score")


def num_comments_density(spark: SparkSession, d: str) -> DataFrame:
    """Gaussian kernel density of post comment counts on the fixed grid."""
    return P.kernel_density(spark, tables.posts(spark, d), "num_comments")


def score_comment_pairs(spark: SparkSession, d: str) -> DataFrame:
    """Joint distribution of post score and comment count."""
    return tables.posts(spark, d).groupBy("score", "num_comments").count()


def scored_post_count(spark: SparkSession, d: str) -> DataFrame:
    """Number of stored post scores."""
    return tables.post_scores(spark, d).agg(F.count(F.lit(1)).alias("n"))


def mean_comment_sentiment_by_subreddit(spark: SparkSession, d: str) -> DataFrame:
    """Mean stored comment sentiment per community, zeros included."""
    s = tables.comment_scores(spark, d)
    return s.groupBy("subreddit").agg(
        F.avg(F.col("sentiment_score_title").cast("double")).alias("mean_sentiment"),
        F.count(F.lit(1)).alias("n"),
    )


def hourly_sentiment_by_subreddit(spark: SparkSession, d: str) -> DataFrame:
    """Mean stored post sentiment per community and clock hour."""
    s = tables.post_scores(spark, d)
    return s.groupBy("subreddit", F.date_trunc("hour", "api_timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("sentiment_score_title").cast("double")).alias("mean_sentiment"),
    )


def comments_per_post(spark: SparkSession, d: str) -> DataFrame:
    """Comment volume per discussed post and whether the post is stored.

    Comments are aggregated first (partial aggregation absorbs a thread holding
    a large share of all comments), then matched to the distinct post ids.
    """
    c = tables.comments(spark, d).filter(F.col("submission_id").isNotNull())
    per_post = c.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.min("api_timestamp").alias("first_comment_at"),
        F.max("api_timestamp").alias("last_comment_at"),
    )
    ids = tables.posts(spark, d).select(F.col("id").alias("submission_id")).distinct()
    ids = ids.withColumn("in_store", F.lit(True))
    out = per_post.join(ids, "submission_id", "left")
    return out.select(
        "submission_id", "n_comments", "first_comment_at", "last_comment_at",
        F.coalesce(F.col("in_store"), F.lit(False)).alias("in_store"),
    )


def orphan_comments(spark: SparkSession, d: str) -> DataFrame:
    """Stored comments whose post is not stored (or that name no post)."""
    c = tables.comments(spark, d).select("uuid", "id", "subreddit", "submission_id")
    ids = tables.posts(spark, d).select(F.col("id").alias("submission_id")).distinct()
    return c.join(ids, "submission_id", "left_anti").select("uuid", "id", "subreddit", "submission_id")


def author_activity(spark: SparkSession, d: str) -> DataFrame:
    """Posts and comments per author, communities reached and first appearance."""
    cols = ["author", "subreddit", "api_timestamp"]
    p = tables.posts(spark, d).select(*cols, F.lit(1).alias("is_post"))
    c = tables.comments(spark, d).select(*cols, F.lit(0).alias("is_post"))
    both = p.unionByName(c).filter(F.col("author").isNotNull() & (F.col("author") != "[deleted]"))
    return both.groupBy("author").agg(
        F.sum("is_post").cast("long").alias("n_posts"),
        F.sum(1 - F.col("is_post")).cast("long").alias("n_comments"),
        F.countDistinct("subreddit").alias("communities"),
        F.min("api_timestamp").alias("first_seen"),
    )


def daily_activity_by_subreddit(spark: SparkSession, d: str) -> DataFrame:
    """Daily posts and comments per community."""
    day = F.to_date("api_timestamp").alias("day")
    p = tables.posts(spark, d).select("subreddit", day, F.lit(1).alias("is_post"))
    c = tables.comments(spark, d).select("subreddit", day, F.lit(0).alias("is_post"))
    return p.unionByName(c).groupBy("subreddit", "day").agg(
        F.sum("is_post").cast("long").alias("n_posts"),
        F.sum(1 - F.col("is_post")).cast("long").alias("n_comments"),
    )


def deleted_share_by_subreddit(spark: SparkSession, d: str) -> DataFrame:
    """How much stored comment content per community was deleted or removed."""
    c = tables.comments(spark, d)
    out = c.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("body") == "[deleted]").alias("n_deleted"),
        F.count_if(F.col("body") == "[removed]").alias("n_removed"),
        F.count_if(F.col("body").isNull()).alias("n_null"),
    )
    return out.withColumn("share_gone", (F.col("n_deleted") + F.col("n_removed")) / F.col("n"))


def missing_comments(post_listing: DataFrame, posts: DataFrame, comment_listing: DataFrame, comments: DataFrame) -> DataFrame:
    """Per post with a known comment count: that count, the distinct comments held, and the difference.

    The latest run that gives a count decides, and its greatest one if the run
    gives several; posts never listed have the stored table's. Pairs of post and
    comment are made distinct before they are counted, so a thread with a tenth
    of all comments spreads over all tasks.
    """
    fetched = post_listing.filter("num_comments IS NOT NULL").groupBy(F.col("id").alias("submission_id")).agg(
        F.max(F.struct("run_id", "num_comments"))["num_comments"].alias("fetched")
    )
    stored = posts.groupBy(F.col("id").alias("submission_id")).agg(F.max("num_comments").alias("stored"))
    pairs = comments.select("submission_id", "id").unionByName(comment_listing.select(F.col("submission.id").alias("submission_id"), "id"))
    held = pairs.filter("submission_id IS NOT NULL").distinct().groupBy("submission_id").agg(F.count("*").alias("held"))
    reported = fetched.join(stored, "submission_id", "full").select("submission_id", F.coalesce("fetched", "stored").cast("long").alias("reported"))
    out = reported.filter("reported IS NOT NULL").join(held, "submission_id", "left").fillna(0, ["held"])
    return out.select("submission_id", "reported", "held", (F.col("reported") - F.col("held")).alias("missing"))


def missing_comments_by_post(spark: SparkSession, d: str) -> DataFrame:
    """Reported against collected comments of every post with a known comment count."""
    return missing_comments(tables.post_listing(spark, d), tables.posts(spark, d), tables.comment_listing(spark, d), tables.comments(spark, d))


# Reference SQL (DuckDB, tables as views of the same names) stating what each
# report returns; the tests compare the reports with it.
_UTC = "(api_timestamp AT TIME ZONE 'UTC')"

COUNT_POSTS_BY_SUBREDDIT_SQL = """
SELECT subreddit, count(*) AS count FROM forum_posts GROUP BY subreddit ORDER BY count DESC, subreddit
"""

COUNT_COMMENTS_BY_SUBREDDIT_SQL = """
SELECT subreddit, count(*) AS count FROM forum_comments GROUP BY subreddit ORDER BY count DESC, subreddit
"""

POSTS_BY_YEAR_SQL = f"SELECT CAST(year({_UTC}) AS INTEGER) AS year, count(*) AS count FROM forum_posts GROUP BY 1"
POSTS_BY_MONTH_SQL = f"SELECT CAST(month({_UTC}) AS INTEGER) AS month, count(*) AS count FROM forum_posts GROUP BY 1"
POSTS_BY_DAY_OF_MONTH_SQL = f"SELECT CAST(day({_UTC}) AS INTEGER) AS day_month, count(*) AS count FROM forum_posts GROUP BY 1"
POSTS_BY_WEEKDAY_SQL = f"SELECT CAST(dayofweek({_UTC}) + 1 AS INTEGER) AS day_week, count(*) AS count FROM forum_posts GROUP BY 1"
POSTS_BY_HOUR_SQL = f"SELECT CAST(hour({_UTC}) AS INTEGER) AS hour, count(*) AS count FROM forum_posts GROUP BY 1"
COMMENTS_BY_HOUR_SQL = f"SELECT CAST(hour({_UTC}) AS INTEGER) AS hour, count(*) AS count FROM forum_comments GROUP BY 1"

_DENSITY_SQL = """
WITH v AS (SELECT CAST({col} AS DOUBLE) AS v FROM forum_posts WHERE {col} IS NOT NULL),
n AS (SELECT count(*) AS n FROM v),
vc AS (SELECT v, count(*) AS c FROM v GROUP BY v),
grid AS (SELECT -2 + i / 10 AS x FROM range(1020) t(i))
SELECT x, sum(c * exp(-pow((x - v) / 0.4, 2) / 2)) / (any_value(n) * 0.4 * sqrt(2 * pi())) AS density
FROM grid CROSS JOIN vc CROSS JOIN n GROUP BY x
"""
SCORE_DENSITY_SQL = _DENSITY_SQL.format(col="score")
NUM_COMMENTS_DENSITY_SQL = _DENSITY_SQL.format(col="num_comments")

COMMENT_UPVOTE_DENSITY_SQL = _DENSITY_SQL.format(col="upvotes").replace("forum_posts", "forum_comments")

COMMENT_CALENDAR_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS period, CAST({part} AS INTEGER) AS value, count(*) AS count FROM forum_comments GROUP BY 2"
    for name, part in (("year", f"year({_UTC})"), ("month", f"month({_UTC})"), ("day_month", f"day({_UTC})"), ("day_week", f"dayofweek({_UTC}) + 1"))
)

SCORE_COMMENT_PAIRS_SQL = "SELECT score, num_comments, count(*) AS count FROM forum_posts GROUP BY score, num_comments"
SCORED_POST_COUNT_SQL = "SELECT count(*) AS n FROM post_scores"

MEAN_COMMENT_SENTIMENT_SQL = """
SELECT subreddit, avg(CAST(sentiment_score_title AS DOUBLE)) AS mean_sentiment, count(*) AS n
FROM comment_scores GROUP BY subreddit
"""

HOURLY_SENTIMENT_SQL = f"""
SELECT subreddit, date_trunc('hour', {_UTC}) AS hour_start, count(*) AS n,
       avg(CAST(sentiment_score_title AS DOUBLE)) AS mean_sentiment
FROM post_scores GROUP BY 1, 2
"""

COMMENTS_PER_POST_SQL = """
SELECT submission_id, count(*) AS n_comments, min(api_timestamp) AS first_comment_at,
       max(api_timestamp) AS last_comment_at,
       submission_id IN (SELECT id FROM forum_posts) AS in_store
FROM forum_comments WHERE submission_id IS NOT NULL GROUP BY submission_id
"""

ORPHAN_COMMENTS_SQL = """
SELECT uuid, id, subreddit, submission_id FROM forum_comments c
WHERE submission_id IS NULL OR NOT EXISTS (SELECT 1 FROM forum_posts p WHERE p.id = c.submission_id)
"""

AUTHOR_ACTIVITY_SQL = """
WITH a AS (
  SELECT author, subreddit, api_timestamp, 1 AS is_post FROM forum_posts
  UNION ALL SELECT author, subreddit, api_timestamp, 0 AS is_post FROM forum_comments)
SELECT author, CAST(sum(is_post) AS BIGINT) AS n_posts, CAST(sum(1 - is_post) AS BIGINT) AS n_comments,
       count(DISTINCT subreddit) AS communities, min(api_timestamp) AS first_seen
FROM a WHERE author IS NOT NULL AND author <> '[deleted]' GROUP BY author
"""

DAILY_ACTIVITY_SQL = f"""
WITH a AS (
  SELECT subreddit, CAST({_UTC} AS DATE) AS day, 1 AS is_post FROM forum_posts
  UNION ALL SELECT subreddit, CAST({_UTC} AS DATE) AS day, 0 AS is_post FROM forum_comments)
SELECT subreddit, day, CAST(sum(is_post) AS BIGINT) AS n_posts, CAST(sum(1 - is_post) AS BIGINT) AS n_comments
FROM a GROUP BY subreddit, day
"""

DELETED_SHARE_SQL = """
SELECT subreddit, n, n_deleted, n_removed, n_null, (n_deleted + n_removed) / n AS share_gone FROM (
  SELECT subreddit, count(*) AS n,
         count(*) FILTER (WHERE body = '[deleted]') AS n_deleted,
         count(*) FILTER (WHERE body = '[removed]') AS n_removed,
         count(*) FILTER (WHERE body IS NULL) AS n_null
  FROM forum_comments GROUP BY subreddit)
"""


MISSING_COMMENTS_BY_POST_SQL = """
WITH latest AS (SELECT id, max(run_id) AS run_id FROM post_listing WHERE num_comments IS NOT NULL GROUP BY id),
fetched AS (SELECT l.id, max(num_comments) AS n FROM post_listing l JOIN latest t ON t.id = l.id AND t.run_id = l.run_id GROUP BY l.id),
stored AS (SELECT id, max(num_comments) AS n FROM forum_posts WHERE id NOT IN (SELECT id FROM fetched) GROUP BY id),
pairs AS (SELECT submission_id AS post, id FROM forum_comments UNION SELECT struct_extract(submission, 'id'), id FROM comment_listing),
held AS (SELECT post, count(*) AS n FROM pairs WHERE post IS NOT NULL GROUP BY post)
SELECT r.id AS submission_id, r.n AS reported, coalesce(held.n, 0) AS held, r.n - coalesce(held.n, 0) AS missing
FROM (SELECT * FROM fetched UNION ALL SELECT * FROM stored) r LEFT JOIN held ON held.post = r.id WHERE r.n IS NOT NULL
"""
