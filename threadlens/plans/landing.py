"""From landed pages to the dashboard's averages in one run that can be resumed.

For posts and for comments: merge the listing into the stored table, score what
has no score yet, and average the scores over the trailing five hours.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators.merge import computed_keys
from threadlens.plans import ingest, tables, trends
from threadlens.plans.storage import new_run
from threadlens.sources.store import TableStore


@dataclass
class Inputs:
    """What a run starts from for one kind of item. ``averages`` is absent before the first run."""

    listing: DataFrame
    stored: DataFrame
    scores: DataFrame
    averages: DataFrame | None = None


def land_and_trend(run: TableStore, inputs: Inputs, communities: DataFrame, lexicon: DataFrame, kind: str) -> DataFrame:
    """The average table after one run, which also writes the merged items and their scores.

    Every table is written once to ``run`` and is read by the next step from
    there. A run that stopped gets the same ``run`` again: it skips the tables
    that are complete and makes the others from the same inputs.
    """
    items, k = ingest.KINDS[kind]["table"], trends.KINDS[kind]
    if not run.exists(items):
        ingest.ingest_job(run, inputs.listing, inputs.stored, communities, kind)
    if not run.exists(k["score_table"]):
        trends.scoring_job(run, run.read(items), inputs.scores, lexicon, kind)

    def averages() -> DataFrame:
        rows = trends.trend_rows(run.read(k["score_table"]), kind)
        return rows if inputs.averages is None else trends.replace_by_key(inputs.averages, computed_keys(rows), trends.AVG_KEY)

    return run.once(k["avg_table"], averages)


def landing_job(run: TableStore, inputs: dict[str, Inputs], communities: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Both kinds' averages as ``(kind, subreddit, ingest_timestamp, sentiment_score_avg)``."""
    parts = [
        land_and_trend(run, own, communities, lexicon, kind).select(F.lit(kind).alias("kind"), *trends.AVG_KEY, "sentiment_score_avg")
        for kind, own in inputs.items()
    ]
    return parts[0].unionByName(parts[1])


def landing_to_trends(spark: SparkSession, d: str) -> DataFrame:
    """Merge landed posts and comments, score what is new, and refresh both trailing five-hour trends."""
    inputs = {
        "post": Inputs(tables.post_listing(spark, d), tables.posts(spark, d), tables.post_scores(spark, d)),
        "comment": Inputs(tables.comment_listing(spark, d), tables.comments(spark, d), tables.comment_scores(spark, d)),
    }
    return landing_job(new_run(spark, d, "landing"), inputs, tables.communities(spark, d), tables.lexicon(spark, d))
