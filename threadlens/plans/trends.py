"""Scheduled scoring and trend jobs, and the trend series the dashboard serves.

Scoring (posts by title, comments by body) only touches items whose id has no
score yet: the anti-join runs before the costly cleaning. New score rows replace
old ones with the same (subreddit, api_timestamp) key. Trends are the trailing
five-hour mean score per community at every scored item, recomputed from the
score table and upserted by (subreddit, ingest_timestamp) into the average
table. Every write goes to a new table version, so a stopped job leaves the
previous tables in force and a restart recomputes the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.ids import stable_uuid
from threadlens.functions.sentiment import score_text
from threadlens.functions.text import clean_text
from threadlens.operators.merge import computed_keys, latest_per_key, split_by_written, with_keys
from threadlens.operators.rolling import mean_of, trailing_mean, trailing_sums
from threadlens.plans import tables
from threadlens.plans.storage import store_for
from threadlens.settings import ensure_checkpoint_dir, spread
from threadlens.sources.store import TableStore

FIVE_HOURS = 18_000
TEN_MINUTES = 600
SCORE_KEY = ["subreddit", "api_timestamp"]
AVG_KEY = ["subreddit", "ingest_timestamp"]

KINDS = {
    "post": {
        "items": tables.posts,
        "scores": tables.post_scores,
        "text": "title",
        "uid": "post_uid",
        "score_table": "posts_sentiment_score",
        "avg_table": "posts_sentiment_score_avg",
    },
    "comment": {
        "items": tables.comments,
        "scores": tables.comment_scores,
        "text": "body",
        "uid": "comment_uid",
        "score_table": "comments_sentiment_score",
        "avg_table": "comments_sentiment_score_avg",
    },
}


# ---------------------------------------------------------------- scoring

def due_items(items: DataFrame, scores: DataFrame, text_col: str, uid_col: str) -> DataFrame:
    """Items with text whose uuid has no score row yet.

    They are found from the ids alone, so the text of scored items is not shuffled.
    """
    items = items.filter(F.col(text_col).isNotNull())
    scored = scores.select(F.col(uid_col).alias("uuid"))
    due = computed_keys(items.select("uuid").join(scored, "uuid", "left_anti").distinct())
    return with_keys(items, due, ["uuid"])


def score_items(items: DataFrame, text_col: str, uid_col: str, lexicon: DataFrame) -> DataFrame:
    """Score rows (uid, subreddit, api_timestamp, sentiment_score_title) for ``items``."""
    c = items.select("uuid", "subreddit", "api_timestamp", clean_text(text_col).alias("_clean"))
    scored = score_text(c, "_clean", lexicon, "uuid", "sentiment_score_title")
    return scored.select(
        F.col("uuid").alias(uid_col), "subreddit", "api_timestamp", "sentiment_score_title"
    )


def replace_by_key(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """``old`` with every row whose key is in ``new`` replaced by that row.

    ``new`` holds one row per key. This is an anti-join and a union, with no
    aggregation: when ``new`` is small (an incremental run), AQE broadcasts its
    keys and the large table is only scanned, never shuffled.
    """
    kept = old.join(new.select(*keys), keys, "left_anti").select(*old.columns)
    return kept.unionByName(new.select(*old.columns))


def upsert_scores(scores: DataFrame, new: DataFrame, unique_keys: bool = False) -> DataFrame:
    """The score table with ``new`` rows replacing old rows of the same key; one row per key.

    With ``unique_keys`` (the score table is this store's own output, one row
    per key by construction) only the new keys are touched. Otherwise repeated
    keys are collapsed as well. ``new`` is read more than once.
    """
    if unique_keys:
        return replace_by_key(scores, new, SCORE_KEY)
    rest, hit = split_by_written(scores, new, SCORE_KEY)
    both = hit.withColumn("_w", F.lit(0)).unionByName(new.select(*scores.columns).withColumn("_w", F.lit(1)))
    return rest.unionByName(latest_per_key(both, SCORE_KEY, F.col("_w")).drop("_w"))


def new_scores(items: DataFrame, scores: DataFrame, lexicon: DataFrame, kind: str) -> DataFrame:
    """Score rows of the items that have none yet, computed once: later steps read them more than once."""
    k = KINDS[kind]
    ensure_checkpoint_dir(items.sparkSession)
    due = due_items(items, scores, k["text"], k["uid"])
    return score_items(due, k["text"], k["uid"], lexicon).checkpoint()


def scoring_job(
    store: TableStore,
    items: DataFrame,
    scores: DataFrame,
    lexicon: DataFrame,
    kind: str,
    unique_keys: bool = False,
) -> DataFrame:
    """Score due items, upsert them, write the new score table version and return it.

    ``unique_keys`` says the score table already holds one row per key (it is
    a version this job wrote), which lets the upsert touch only new keys.
    """
    new = new_scores(items, scores, lexicon, kind)
    return store.write(KINDS[kind]["score_table"], upsert_scores(scores, new, unique_keys))


# ---------------------------------------------------------------- trends

def trend_rows(scores: DataFrame, kind: str) -> DataFrame:
    """(uuid, subreddit, ingest_timestamp, sentiment_score_avg) for every score row."""
    t = trailing_mean(
        scores.select("subreddit", "api_timestamp", "sentiment_score_title"),
        ["subreddit"], "api_timestamp", "sentiment_score_title", FIVE_HOURS, "_avg",
    )
    return _as_average_rows(t, kind)


def _as_average_rows(t: DataFrame, kind: str) -> DataFrame:
    avg = F.col("_avg").cast("float")
    return t.select(
        stable_uuid(f"{kind}-average", "subreddit", "api_timestamp", avg).alias("uuid"),
        "subreddit",
        F.col("api_timestamp").alias("ingest_timestamp"),
        avg.alias("sentiment_score_avg"),
    )


def upsert_averages(store: TableStore, kind: str, rows: DataFrame) -> DataFrame:
    """Upsert average rows by (subreddit, ingest_timestamp); return the rows as stored."""
    table = KINDS[kind]["avg_table"]
    cols = ["uuid", "subreddit", "ingest_timestamp", "sentiment_score_avg"]
    rows = rows.select(*cols)
    if not store.exists(table):
        return store.write(table, rows)
    # The rows feed both the merge and the result; a reliable checkpoint (in the
    # shared checkpoint folder) computes them once.
    ensure_checkpoint_dir(store.spark)
    rows = rows.checkpoint(eager=True)
    store.write(table, replace_by_key(store.read(table).select(*cols), rows, AVG_KEY))
    return rows


def refresh_job(store: TableStore, scores: DataFrame, kind: str) -> DataFrame:
    """Recompute every trailing average from the score table and upsert them."""
    return upsert_averages(store, kind, trend_rows(scores, kind))


def changed_trend_rows(
    updated: DataFrame, before: DataFrame, kind: str, written: DataFrame | None = None
) -> DataFrame:
    """Trend rows of ``updated`` whose average a change since ``before`` can move.

    C, the rows new or different in ``updated``, can only change averages at
    times within five hours after them. Only the (community, five-hour bucket)
    slices around C are read into the window; the rest of the history is not.
    ``written`` holds the keys of the rows just scored, if the caller has them:
    C is then sought among those keys alone and not in the full tables.
    """
    uid = KINDS[kind]["uid"]
    cols = [uid, "subreddit", "api_timestamp", "sentiment_score_title"]
    now, then = updated.select(*cols), before.select(*cols)
    if written is not None:
        now, then = with_keys(now, written, SCORE_KEY), with_keys(then, written, SCORE_KEY)
    changed = now.join(then, cols, "left_anti")
    bucket = F.floor(F.unix_seconds("api_timestamp") / FIVE_HOURS)
    needed = (
        changed.select("subreddit", bucket.alias("_b"))
        .distinct()
        .select("subreddit", F.explode(F.array(F.col("_b") - 1, F.col("_b"), F.col("_b") + 1)).alias("_b"))
        .distinct()
    )
    window_rows = updated.withColumn("_b", bucket).join(needed, ["subreddit", "_b"], "left_semi")
    marked = window_rows.select(
        "subreddit", "api_timestamp", "sentiment_score_title", F.lit(None).cast("int").alias("_c"), F.lit(True).alias("_row")
    ).unionByName(
        changed.select(
            "subreddit", "api_timestamp", F.lit(None).cast("float").alias("sentiment_score_title"),
            F.lit(1).alias("_c"), F.lit(False).alias("_row"),
        )
    )
    summed = trailing_sums(
        marked, ["subreddit"], "api_timestamp",
        {"m": F.col("sentiment_score_title"), "c": F.col("_c")}, FIVE_HOURS,
    )
    hit = summed.filter(F.col("_row") & (F.col("_n_c") > 0))
    return _as_average_rows(hit.withColumn("_avg", mean_of("m")), kind)


# ---------------------------------------------------------------- queries

def _job(spark: SparkSession, d: str, kind: str) -> DataFrame:
    k = KINDS[kind]
    items = spread(k["items"](spark, d))
    return scoring_job(store_for(spark, d), items, k["scores"](spark, d), tables.lexicon(spark, d), kind)


def score_posts(spark: SparkSession, d: str) -> DataFrame:
    """Score titles of posts not yet scored; upsert into the post score table."""
    return _job(spark, d, "post")


def score_comments(spark: SparkSession, d: str) -> DataFrame:
    """Score bodies of comments not yet scored; upsert into the comment score table."""
    return _job(spark, d, "comment")


def refresh_post_trends(spark: SparkSession, d: str) -> DataFrame:
    """Trailing five-hour mean post sentiment at every scored post, upserted."""
    return refresh_job(store_for(spark, d), tables.post_scores(spark, d), "post")


def refresh_comment_trends(spark: SparkSession, d: str) -> DataFrame:
    """Trailing five-hour mean comment sentiment at every scored comment, upserted."""
    return refresh_job(store_for(spark, d), tables.comment_scores(spark, d), "comment")


def _score_and_trend(spark: SparkSession, d: str, kind: str) -> DataFrame:
    store = store_for(spark, d)
    updated = _job(spark, d, kind)  # the trend starts only once this write succeeded
    return refresh_job(store, updated, kind)


def score_and_trend_posts(spark: SparkSession, d: str) -> DataFrame:
    """Post scoring, then the post trend refresh over the updated score table."""
    return _score_and_trend(spark, d, "post")


def score_and_trend_comments(spark: SparkSession, d: str) -> DataFrame:
    """Comment scoring, then the comment trend refresh over the updated score table."""
    return _score_and_trend(spark, d, "comment")


def _incremental(spark: SparkSession, d: str, kind: str) -> DataFrame:
    store, k = store_for(spark, d), KINDS[kind]
    before = k["scores"](spark, d)
    if not store.exists(k["avg_table"]):
        refresh_job(store, before, kind)  # the averages as they stood before the new scores
    new = new_scores(spread(k["items"](spark, d)), before, tables.lexicon(spark, d), kind)
    updated = store.write(k["score_table"], upsert_scores(before, new))
    written = computed_keys(new.select(*SCORE_KEY).distinct())
    return upsert_averages(store, kind, changed_trend_rows(updated, before, kind, written))


def incremental_post_trends(spark: SparkSession, d: str) -> DataFrame:
    """After scoring new posts, recompute and upsert only the averages they can change."""
    return _incremental(spark, d, "post")


def incremental_comment_trends(spark: SparkSession, d: str) -> DataFrame:
    """After scoring new comments, recompute and upsert only the averages they can change."""
    return _incremental(spark, d, "comment")


DEFAULT_SERIES_END = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def trend_series(
    scores: DataFrame, kind: str, lo: dt.datetime | None = None, hi: dt.datetime | None = None
) -> DataFrame:
    """Trend rows with lo < ingest_timestamp < hi (both open), average widened to double.

    Only scores in (lo - 5 h, hi) can feed those rows; that filter reaches the
    Parquet scan, so a short range reads a short slice.
    """
    hi = hi or DEFAULT_SERIES_END
    lo = lo or hi - dt.timedelta(days=20)
    lo_l, hi_l = F.lit(lo).cast("timestamp"), F.lit(hi).cast("timestamp")
    reach = F.lit(lo - dt.timedelta(seconds=FIVE_HOURS)).cast("timestamp")
    window_in = scores.filter((F.col("api_timestamp") >= reach) & (F.col("api_timestamp") < hi_l))
    t = trend_rows(window_in, kind)
    t = t.filter((F.col("ingest_timestamp") > lo_l) & (F.col("ingest_timestamp") < hi_l))
    return t.select(
        "subreddit", F.col("sentiment_score_avg").cast("double").alias("sentiment_score_avg"), "ingest_timestamp"
    )


def post_trend_series(spark: SparkSession, d: str, lo=None, hi=None) -> DataFrame:
    """Post sentiment trend of every community for a time range (default: 20 days to 2026-05-01)."""
    return trend_series(tables.post_scores(spark, d), "post", lo, hi)


def comment_trend_series(spark: SparkSession, d: str, lo=None, hi=None) -> DataFrame:
    """Comment sentiment trend of every community for a time range."""
    return trend_series(tables.comment_scores(spark, d), "comment", lo, hi)


def latest_trend(s: DataFrame) -> DataFrame:
    """The newest trailing five-hour mean of each community in a score table.

    Only the last five hours of each community matter, so this is a per-community
    aggregate over that slice, with no window over the whole history.
    """
    # One row per community, broadcast if they are few: the busiest one's scores then stay where they are.
    last = computed_keys(s.groupBy("subreddit").agg(F.max("api_timestamp").alias("_last")))
    recent = s.join(last, "subreddit").filter(
        F.col("api_timestamp") >= F.col("_last") - F.expr(f"INTERVAL {FIVE_HOURS} SECONDS")
    )
    out = recent.groupBy("subreddit", "_last").agg(
        F.sum(F.col("sentiment_score_title").cast("decimal(28,20)")).alias("_s"),
        F.count("sentiment_score_title").alias("_n"),
    )
    return out.select(
        "subreddit",
        F.col("_last").alias("ingest_timestamp"),
        F.when(F.col("_n") > 0, (F.col("_s") / F.col("_n").cast("decimal(20,0)")).cast("double"))
        .cast("float")
        .alias("sentiment_score_avg"),
    )


def latest_trend_per_subreddit(spark: SparkSession, d: str) -> DataFrame:
    """The newest trailing five-hour post sentiment of each community."""
    return latest_trend(tables.post_scores(spark, d))


def latest_comment_trend_per_subreddit(spark: SparkSession, d: str) -> DataFrame:
    """The newest trailing five-hour comment sentiment of each community."""
    return latest_trend(tables.comment_scores(spark, d))


def rolling_post_scores_10m(spark: SparkSession, d: str) -> DataFrame:
    """Each post score with its community's mean over the ten minutes ending at it."""
    s = tables.post_scores(spark, d)
    return trailing_mean(s, ["subreddit"], "api_timestamp", "sentiment_score_title", TEN_MINUTES, "score_rolling_average")


def rolling_comment_scores_10m(spark: SparkSession, d: str) -> DataFrame:
    """Each comment score with its community's mean over the ten minutes ending at it."""
    s = tables.comment_scores(spark, d)
    return trailing_mean(s, ["subreddit"], "api_timestamp", "sentiment_score_title", TEN_MINUTES, "score_rolling_average")


# Reference SQL (DuckDB): the trend as a plain RANGE window.
_TREND_SQL = """
SELECT subreddit, api_timestamp AS ingest_timestamp,
       CAST(avg(CAST(sentiment_score_title AS DOUBLE)) OVER (
         PARTITION BY subreddit ORDER BY api_timestamp
         RANGE BETWEEN INTERVAL {width} SECONDS PRECEDING AND CURRENT ROW) AS FLOAT) AS a
FROM {table}
"""

_SERIES_SQL = """
SELECT subreddit, CAST(a AS DOUBLE) AS sentiment_score_avg, ingest_timestamp FROM ({trend})
WHERE ingest_timestamp > TIMESTAMPTZ '2026-04-11 00:00:00+00' AND ingest_timestamp < TIMESTAMPTZ '2026-05-01 00:00:00+00'
"""

POST_TREND_SERIES_SQL = _SERIES_SQL.format(trend=_TREND_SQL.format(width=FIVE_HOURS, table="post_scores"))
COMMENT_TREND_SERIES_SQL = _SERIES_SQL.format(trend=_TREND_SQL.format(width=FIVE_HOURS, table="comment_scores"))

LATEST_TREND_SQL = f"""
SELECT subreddit, ingest_timestamp, a AS sentiment_score_avg FROM (
  SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY ingest_timestamp DESC) AS rn
  FROM ({_TREND_SQL.format(width=FIVE_HOURS, table="post_scores")}))
WHERE rn = 1
"""

ROLLING_POST_SCORES_10M_SQL = """
SELECT post_uid, subreddit, api_timestamp, sentiment_score_title,
       avg(CAST(sentiment_score_title AS DOUBLE)) OVER (
         PARTITION BY subreddit ORDER BY api_timestamp
         RANGE BETWEEN INTERVAL 600 SECONDS PRECEDING AND CURRENT ROW) AS score_rolling_average
FROM post_scores
"""

LATEST_COMMENT_TREND_SQL = LATEST_TREND_SQL.replace("post_scores", "comment_scores")

ROLLING_COMMENT_SCORES_10M_SQL = ROLLING_POST_SCORES_10M_SQL.replace("post_uid", "comment_uid").replace(
    "post_scores", "comment_scores"
)
