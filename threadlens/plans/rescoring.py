"""Scoring every stored text anew, for instance after a change of the word list.

The scheduled job scores only what has no score yet, so a new word list would
leave old and new scores side by side, and averages that mix both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators.rolling import trailing_mean
from threadlens.plans import tables, trends
from threadlens.plans.storage import new_run
from threadlens.settings import spread
from threadlens.sources.store import TableStore

SCORE = "sentiment_score_title"


def rescore_kind(run: TableStore, items: DataFrame, old: DataFrame, lexicon: DataFrame, kind: str) -> DataFrame:
    """Write the score and average tables of one kind, and return its scores beside the old ones."""
    k = trends.KINDS[kind]
    uid = k["uid"]
    with_text = items.filter(F.col(k["text"]).isNotNull())
    scores = run.once(k["score_table"], lambda: trends.score_items(with_text, k["text"], uid, lexicon))
    run.once(k["avg_table"], lambda: trends.trend_rows(scores, kind))
    before = old.groupBy(uid).agg(F.max(SCORE).alias("old_score"))
    averaged = trailing_mean(scores, ["subreddit"], "api_timestamp", SCORE, trends.FIVE_HOURS, "_avg")
    return averaged.join(before, uid, "left").select(
        F.lit(kind).alias("kind"), F.col(uid).alias("uuid"), "subreddit", F.col("api_timestamp").alias("ingest_timestamp"),
        "old_score", F.col(SCORE).alias("new_score"), F.col("_avg").cast("float").alias("sentiment_score_avg"),
    )


def rescore_job(run: TableStore, items: dict[str, DataFrame], old: dict[str, DataFrame], lexicon: DataFrame) -> DataFrame:
    """Both kinds' rows as ``(kind, uuid, subreddit, ingest_timestamp, old_score, new_score, sentiment_score_avg)``.

    The four new tables hold scores of the given texts alone. Each is written
    once to ``run``, apart from the tables in force, so none ever mixes old and
    new scores, and a run that stopped goes on with the same ``run``.
    """
    parts = [rescore_kind(run, items[kind], old[kind], lexicon, kind) for kind in trends.KINDS]
    return parts[0].unionByName(parts[1])


def rescore_stored_texts(spark: SparkSession, d: str) -> DataFrame:
    """Score all stored titles and comments anew and rebuild both trends."""
    items = {kind: spread(k["items"](spark, d)) for kind, k in trends.KINDS.items()}
    old = {kind: k["scores"](spark, d) for kind, k in trends.KINDS.items()}
    return rescore_job(new_run(spark, d, "rescoring"), items, old, tables.lexicon(spark, d))
