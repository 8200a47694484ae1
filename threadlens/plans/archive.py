"""The historical post export: validation, summaries and the backfill job.

Every field of the export is text. A field is missing when empty or ``NA``.
``created_timestamp``, ``score`` and ``num_comments`` must be decimal numbers
(``12`` and ``12.0`` alike) and are truncated toward zero. A row missing its
id or community, or whose numbers do not parse, is quarantined with the first
failing field, not written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens import schemas
from threadlens.functions.timeparts import epoch_to_timestamp
from threadlens.operators.merge import assign_write_ids, collapse_writes, split_by_written, with_write_seq
from threadlens.operators.profile import describe_numeric, describe_text
from threadlens.plans import tables
from threadlens.plans.ingest import stored_seq
from threadlens.plans.storage import store_for
from threadlens.sources.store import TableStore

MISSING_MARKERS = ("", "NA")
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
CHECKED_FIELDS = ("id", "subreddit", "created_timestamp", "score", "num_comments")
NUMERIC_FIELDS = ("created_timestamp", "score", "num_comments")


def missing(c: str) -> Column:
    return F.col(c).isNull() | F.col(c).isin(*MISSING_MARKERS)


def no_number(c: str) -> Column:
    """The field is missing or no decimal number."""
    return missing(c) | ~F.col(c).rlike(DECIMAL_NUMBER)


def fails(c: str) -> Column:
    """The field is missing, or (numeric fields) no decimal number that its column can hold."""
    if c not in NUMERIC_FIELDS:
        return missing(c)
    return no_number(c) | truncated(c, "long" if c == "created_timestamp" else "int").isNull()


def truncated(c: str, to: str) -> Column:
    """A validated decimal-number field truncated toward zero."""
    whole = F.regexp_extract(c, "^[+-]?[0-9]*", 0)
    return F.when(whole.isin("", "+", "-"), F.lit(0).cast(to)).otherwise(whole.try_cast(to))


def first_failure(archive: DataFrame) -> DataFrame:
    """Add ``field``: the first failing checked field, null for a valid row."""
    field = F.lit(None).cast("string")
    for c in reversed(CHECKED_FIELDS):
        field = F.when(fails(c), F.lit(c)).otherwise(field)
    return archive.withColumn("field", field)


def archive_rejects_of(archive: DataFrame) -> DataFrame:
    bad = first_failure(archive).filter(F.col("field").isNotNull())
    raw = F.lit(None).cast("string")
    for c in CHECKED_FIELDS:
        raw = F.when(F.col("field") == c, F.col(c)).otherwise(raw)
    return bad.select("id", "field", raw.alias("raw"))


def archive_posts(archive: DataFrame) -> DataFrame:
    """Valid export rows mapped to stored post columns."""
    return mapped_posts(first_failure(archive).filter(F.col("field").isNull()))


def mapped_posts(valid: DataFrame, *carry: str) -> DataFrame:
    """Export rows that passed the checks, as stored post columns, with the columns ``carry`` unchanged."""

    def text(c: str) -> Column:
        return F.when(~missing(c), F.col(c))

    return valid.select(
        F.lit(None).cast("string").alias("uuid"),
        F.col("id"),
        truncated("num_comments", "int").alias("num_comments"),
        F.lit(None).cast("string").alias("name"),
        text("author").alias("author"),
        text("title").alias("title"),
        text("post").alias("selftext"),
        F.col("subreddit"),
        truncated("score", "int").alias("score"),
        F.lit(False).alias("over_18"),
        text("full_link").alias("url"),
        epoch_to_timestamp(truncated("created_timestamp", "long")).alias("api_timestamp"),
        *carry,
    )


# Columns an archive write may leave unset: the body when missing, and the name,
# which the export does not have.
ARCHIVE_KEEP = ["name", "selftext"]
ARCHIVE_LAST = ["uuid", "id", "num_comments", "author", "title", "score", "over_18", "url"]


def load_archive_job(store: TableStore, archive: DataFrame, stored: DataFrame) -> DataFrame:
    """Backfill the post table from the export; write quarantine and table versions.

    The result is stored as ``posts_backfilled``, beside the ``posts`` that the
    listing ingest writes, so neither job replaces the other's rows. To add the
    export to ingested posts, pass the current ``posts`` as ``stored``.

    Archive rows are written after the stored rows. Among differing archive
    rows of one key the one with the greatest content hash wins, a stable
    choice; exact repeats change nothing.
    """
    store.write("posts_archive_quarantine", archive_rejects_of(archive))
    posts = archive_posts(archive)
    seq = F.struct(
        F.lit(1).alias("src"),
        F.lit(None).cast("long").alias("run"),
        F.lit(None).cast("int").alias("pos"),
        F.xxhash64(*[F.col(c) for c in posts.columns]).alias("tie"),
    )
    key = ["subreddit", "api_timestamp"]
    rest, hit = split_by_written(stored, posts, key)
    writes = with_write_seq(hit, stored_seq(hit), ARCHIVE_KEEP).unionByName(with_write_seq(posts, seq, ARCHIVE_KEEP))
    merged = collapse_writes(writes, key, ARCHIVE_LAST, ARCHIVE_KEEP)
    merged = assign_write_ids(merged, "uuid", "post-archive", key)
    columns = schemas.POSTS.fieldNames()
    return store.write("posts_backfilled", rest.select(*columns).unionByName(merged.select(*columns)))


def load_post_archive(spark: SparkSession, d: str) -> DataFrame:
    """Backfill the stored post table from the historical export."""
    return load_archive_job(store_for(spark, d), tables.post_archive(spark, d), tables.posts(spark, d))


def archive_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Export rows the archive load quarantines, with the first failing field."""
    return archive_rejects_of(tables.post_archive(spark, d))


def archive_score_summary(spark: SparkSession, d: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of the export's numeric scores."""
    a = tables.post_archive(spark, d)
    scores = a.select(
        F.when(~no_number("score"), F.col("score").try_cast("double")).alias("score")
    )
    return describe_numeric(scores, "score")


def archive_post_summary(spark: SparkSession, d: str) -> DataFrame:
    """Filled count, distinct count and commonest value of the export's body field."""
    a = tables.post_archive(spark, d)
    return describe_text(a.select(F.when(~missing("post"), F.col("post")).alias("post")), "post")


# Reference SQL (DuckDB) for the export reports.
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _bad_sql(c: str) -> str:
    bad = f"{c} IS NULL OR {c} IN ('', 'NA')"
    if c in NUMERIC_FIELDS:
        bad += f" OR NOT regexp_full_match({c}, '{_NUM}')"
    return bad


ARCHIVE_REJECTS_SQL = (
    "SELECT id, field, CASE field "
    + " ".join(f"WHEN '{c}' THEN {c}" for c in CHECKED_FIELDS)
    + " END AS raw FROM (SELECT *, CASE "
    + " ".join(f"WHEN {_bad_sql(c)} THEN '{c}'" for c in CHECKED_FIELDS)
    + " END AS field FROM post_archive) WHERE field IS NOT NULL"
)

ARCHIVE_SCORE_SUMMARY_SQL = f"""
WITH v AS (SELECT CAST(score AS DOUBLE) AS s FROM post_archive WHERE NOT ({_bad_sql('score')}))
SELECT count(s) AS count, avg(s) AS mean, stddev_samp(s) AS std, min(s) AS min,
       quantile_cont(s, 0.25) AS q25, quantile_cont(s, 0.5) AS q50, quantile_cont(s, 0.75) AS q75, max(s) AS max
FROM v
"""

ARCHIVE_POST_SUMMARY_SQL = """
WITH c AS (SELECT post, count(*) AS n FROM post_archive WHERE post IS NOT NULL AND post NOT IN ('', 'NA') GROUP BY post)
SELECT CAST(sum(n) AS BIGINT) AS count, count(*) AS unique,
       (SELECT post FROM c ORDER BY n DESC, post LIMIT 1) AS top, max(n) AS freq
FROM c
"""
