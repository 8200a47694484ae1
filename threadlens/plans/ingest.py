"""Listing ingest: landed post and comment pages merged into the stored tables.

A listing row is used when its community is tracked, its listing position is
within the per-run limit (2,000 posts, 10,000 comments, the newest items of a
community) and it has a creation time; other rows go to a quarantine table
with the reason. Used rows are mapped to the stored columns and merged by
(subreddit, creation second): stored rows are written first, then listing rows
by run and position. Some columns take the last write (null included), the
others keep the last non-null value, so items of one second blend as they do in
the store. A key the listing writes gets a stable new uuid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens import schemas
from threadlens.functions.timeparts import epoch_to_timestamp
from threadlens.operators.merge import SEQ, assign_write_ids, collapse_writes, split_by_written, with_write_seq
from threadlens.plans import tables
from threadlens.plans.storage import store_for
from threadlens.sources.store import TableStore

KEY = ["subreddit", "api_timestamp"]

KINDS = {
    "post": {
        "listing": tables.post_listing,
        "stored": tables.posts,
        "schema": schemas.POSTS,
        "table": "posts",
        "limit": 2000,
        "last": ["uuid", "id", "num_comments", "score", "over_18"],
        "keep": list(schemas.POST_KEEP_IF_UNSET),
        "columns": lambda: {
            "uuid": F.lit(None).cast("string"),
            "id": F.col("id"),
            "num_comments": F.col("num_comments"),
            "name": F.col("name"),
            "author": F.col("author.name"),
            "title": F.col("title"),
            "selftext": F.col("selftext"),
            "subreddit": F.col("subreddit.display_name"),
            "score": F.col("score"),
            "over_18": F.col("over_18"),
            "url": F.col("url"),
            "api_timestamp": epoch_to_timestamp("created_utc"),
        },
    },
    "comment": {
        "listing": tables.comment_listing,
        "stored": tables.comments,
        "schema": schemas.COMMENTS,
        "table": "comments",
        "limit": 10000,
        "last": ["uuid", "id", "upvotes", "downvotes", "over_18"],
        "keep": list(schemas.COMMENT_KEEP_IF_UNSET),
        "columns": lambda: {
            "uuid": F.lit(None).cast("string"),
            "id": F.col("id"),
            "name": F.col("name"),
            "author": F.col("author.name"),
            "body": F.col("body"),
            "subreddit": F.col("subreddit.display_name"),
            "upvotes": F.col("ups"),
            "downvotes": F.col("downs"),
            "over_18": F.col("over_18"),
            "permalink": F.col("permalink"),
            "api_timestamp": epoch_to_timestamp("created_utc"),
            "submission_id": F.col("submission.id"),
        },
    },
}


def tracked_names(communities: DataFrame) -> DataFrame:
    return communities.filter(F.col("tracked")).select(F.col("subreddit").alias("_community")).distinct()


def classify(listing: DataFrame, communities: DataFrame, limit: int) -> DataFrame:
    """Add ``reason``: null for a used row, else the first of untracked,
    no_created_utc, beyond_limit."""
    tracked = tracked_names(communities).withColumn("_tracked", F.lit(True))
    joined = listing.join(tracked, listing["subreddit.display_name"] == tracked["_community"], "left")
    reason = (
        F.when(F.col("_tracked").isNull(), "untracked")
        .when(F.col("created_utc").isNull(), "no_created_utc")
        .when(F.col("listing_pos") > limit, "beyond_limit")
    )
    return joined.withColumn("reason", reason).drop("_community", "_tracked")


def handled(listing: DataFrame, communities: DataFrame, limit: int) -> DataFrame:
    """Listing rows the ingest uses."""
    used = listing.filter(F.col("created_utc").isNotNull() & (F.col("listing_pos") <= limit))
    tracked = tracked_names(communities)
    return used.join(tracked, used["subreddit.display_name"] == tracked["_community"], "left_semi")


def rejects_of(classified: DataFrame) -> DataFrame:
    """The quarantined rows of a classified listing, with their reason."""
    c = classified.filter(F.col("reason").isNotNull())
    return c.select(
        "run_id", "listing_pos", "id", F.col("subreddit.display_name").alias("subreddit"), "reason"
    )


def rejects(listing: DataFrame, communities: DataFrame, limit: int) -> DataFrame:
    """The quarantined listing rows with their reason."""
    return rejects_of(classify(listing, communities, limit))


def listing_seq(listing: DataFrame) -> Column:
    """Write order of listing rows: after all stored rows, by run then position.

    The last field breaks ties between differing rows of one run and position
    by a 64-bit hash of the content, so the winner never depends on partitioning.
    """
    return F.struct(
        F.lit(1).alias("src"),
        F.col("run_id").alias("run"),
        F.col("listing_pos").alias("pos"),
        F.xxhash64(*[F.col(c) for c in listing.columns]).alias("tie"),
    )


def stored_seq(stored: DataFrame) -> Column:
    """Write order of rows already stored: before every listing row.

    Stored rows repeating a key are ordered by content, a stable choice.
    """
    return F.struct(
        F.lit(0).alias("src"),
        F.lit(None).cast("long").alias("run"),
        F.lit(None).cast("int").alias("pos"),
        F.xxhash64(*[F.col(c) for c in stored.columns]).alias("tie"),
    )


def mapped_writes(listing: DataFrame, kind: str) -> DataFrame:
    """Used listing rows as stored-table writes, tagged with their write order."""
    k = KINDS[kind]
    mapped = listing.select(*[c.alias(n) for n, c in k["columns"]().items()], listing_seq(listing).alias(SEQ))
    return with_write_seq(mapped, F.col(SEQ), k["keep"])


def stored_writes(stored: DataFrame, kind: str) -> DataFrame:
    """Stored rows as the first writes of their keys."""
    return with_write_seq(stored, stored_seq(stored), KINDS[kind]["keep"])


def combine_writes(
    writes: DataFrame, kind: str, key: list[str] | None = None, more: dict[str, Column] | None = None
) -> DataFrame:
    """Collapse tagged writes to one row per key, as one write that can be merged with others.

    ``more`` names further aggregates over the writes of a key.
    """
    k = KINDS[kind]
    key = key or KEY
    last = [c for c in k["last"] if c not in key]
    keep = [c for c in k["keep"] if c not in key]
    return collapse_writes(writes, key, last + [c for c in KEY if c not in key], keep, more)


def merge_writes(
    writes: DataFrame, kind: str, key: list[str] | None = None, more: dict[str, Column] | None = None
) -> DataFrame:
    """The stored row of each key after ``writes``, with per-column write orders kept.

    The key defaults to (subreddit, api_timestamp), the store's own key, under
    which items of one community and second collide. The result can be merged
    again with later writes (streaming ingest keeps it as its state).
    """
    return assign_write_ids(combine_writes(writes, kind, key, more), "uuid", f"{kind}-listing", key or KEY)


def public_rows(state: DataFrame, kind: str) -> DataFrame:
    """The stored-table columns of merged rows, in declared order."""
    return state.select(*KINDS[kind]["schema"].fieldNames())


def merge_touched(state: DataFrame, new_writes: DataFrame, kind: str, key: list[str] | None = None) -> DataFrame:
    """Merge tagged writes into a tagged state, touching only the keys written.

    The state must hold one row per key (a merge result). State rows of keys no
    write touches pass through untouched (a broadcast anti-join when the batch
    is small); only the touched keys are grouped.
    """
    key = key or KEY
    touched = new_writes.select(*key).distinct()
    rest = state.join(touched, key, "left_anti").select(*state.columns)
    hit = state.join(touched, key, "left_semi").select(*state.columns)
    merged = merge_writes(hit.unionByName(new_writes), kind, key)
    return rest.unionByName(merged.select(*state.columns))


def ingest_counts(used: DataFrame, kind: str) -> DataFrame:
    """(kind, run_id, subreddit, n) over used listing rows, before key collisions."""
    return used.groupBy(
        F.lit(kind).alias("kind"), "run_id", F.col("subreddit.display_name").alias("subreddit")
    ).agg(F.count(F.lit(1)).alias("n"))


def ingest_job(
    store: TableStore,
    listing: DataFrame,
    stored: DataFrame,
    communities: DataFrame,
    kind: str,
    stored_unique: bool = False,
    key: list[str] | None = None,
) -> DataFrame:
    """Merge used listing rows into ``stored``; write the table, quarantine and counts.

    ``stored_unique`` says ``stored`` holds one row per key (for example a
    version this job wrote), which saves the search for repeated keys. Only
    written and repeated keys are merged; other rows pass through. ``key`` replaces the
    default (subreddit, api_timestamp) key, for example by ``["id"]`` to keep
    items of one second apart.
    """
    k = KINDS[kind]
    # The quarantine, the counts and the merge's keys each read a few columns of
    # the listing. That costs less than holding whole rows, texts included.
    classified = classify(listing, communities, k["limit"])
    used = classified.filter(F.col("reason").isNull()).drop("reason")
    store.write(f"{k['table']}_quarantine", rejects_of(classified))
    store.write(f"{k['table']}_ingest_counts", ingest_counts(used, kind))
    state = stored_writes(stored, kind)
    new = mapped_writes(used, kind).select(*state.columns)
    if stored_unique:
        merged = merge_touched(state, new, kind, key)
    else:
        rest, hit = split_by_written(state, new, key or KEY)
        merged = rest.unionByName(merge_writes(hit.unionByName(new), kind, key).select(*state.columns))
    return store.write(k["table"], public_rows(merged, kind))


def _ingest(spark: SparkSession, d: str, kind: str) -> DataFrame:
    k = KINDS[kind]
    return ingest_job(
        store_for(spark, d), k["listing"](spark, d), k["stored"](spark, d), tables.communities(spark, d), kind
    )


def ingest_post_listing(spark: SparkSession, d: str) -> DataFrame:
    """Merge landed post listing pages into the stored post table."""
    return _ingest(spark, d, "post")


def ingest_comment_listing(spark: SparkSession, d: str) -> DataFrame:
    """Merge landed comment listing pages into the stored comment table."""
    return _ingest(spark, d, "comment")


def listing_ingest_counts(spark: SparkSession, d: str) -> DataFrame:
    """Posts and comments each run handled per community, before key collisions."""
    comm = tables.communities(spark, d)
    p = ingest_counts(handled(tables.post_listing(spark, d), comm, 2000), "post")
    c = ingest_counts(handled(tables.comment_listing(spark, d), comm, 10000), "comment")
    return p.unionByName(c)


def post_listing_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Post listing rows the ingest leaves out, with the reason."""
    return rejects(tables.post_listing(spark, d), tables.communities(spark, d), 2000)


def comment_listing_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Comment listing rows the ingest leaves out, with the reason."""
    return rejects(tables.comment_listing(spark, d), tables.communities(spark, d), 10000)


def skip_known_posts(spark: SparkSession, d: str) -> DataFrame:
    """Listing posts whose id is not stored yet (an optional ingest pre-filter)."""
    known = tables.posts(spark, d).select("id").distinct()
    return tables.post_listing(spark, d).join(known, "id", "left_anti").select(*schemas.POST_LISTING.fieldNames())


def skip_known_comments(spark: SparkSession, d: str) -> DataFrame:
    """Listing comments whose id is not stored yet."""
    known = tables.comments(spark, d).select("id").distinct()
    return tables.comment_listing(spark, d).join(known, "id", "left_anti").select(
        *schemas.COMMENT_LISTING.fieldNames()
    )


def estimate_post_votes(spark: SparkSession, d: str) -> DataFrame:
    """Up and down votes of each fetched post from its net score and upvote ratio."""
    l = tables.post_listing(spark, d)
    ratio = F.when(F.col("upvote_ratio") != 0, F.col("upvote_ratio"))
    return l.select(
        "run_id", "id", F.col("subreddit.display_name").alias("subreddit"), "score", "upvote_ratio",
        F.col("score").alias("upvotes"),
        (F.col("score") / ratio - F.col("score")).alias("downvotes"),
    )


def key_collision_report(spark: SparkSession, d: str) -> DataFrame:
    """Listed posts that share a community and creation second, and so collapse."""
    l = tables.post_listing(spark, d).filter(F.col("created_utc").isNotNull())
    keyed = l.select(
        F.col("subreddit.display_name").alias("subreddit"),
        epoch_to_timestamp("created_utc").alias("api_timestamp"),
        "id",
    )
    out = keyed.groupBy("subreddit", "api_timestamp").agg(
        F.countDistinct("id").alias("n_ids"),
        F.sort_array(F.collect_set("id")).alias("ids"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return out.filter(F.col("n_ids") >= 2)


def post_refetch_changes(spark: SparkSession, d: str) -> DataFrame:
    """How each post's score and comment count changed between first and last fetch."""
    l = tables.post_listing(spark, d)
    snap = F.struct("fetched_at", "score", "num_comments")
    out = l.groupBy("id").agg(
        F.countDistinct("run_id").alias("fetches"),
        F.min_by(snap, "run_id").alias("_first"),
        F.max_by(snap, "run_id").alias("_last"),
    )
    return out.select(
        "id", "fetches",
        F.col("_first.fetched_at").alias("first_fetched_at"),
        F.col("_last.fetched_at").alias("last_fetched_at"),
        F.col("_first.score").alias("score_first"),
        F.col("_last.score").alias("score_last"),
        F.col("_first.num_comments").alias("comments_first"),
        F.col("_last.num_comments").alias("comments_last"),
        (F.col("_last.score") - F.col("_first.score")).alias("score_change"),
    )


def latest_post_versions(spark: SparkSession, d: str) -> DataFrame:
    """Current state of every fetched post by id, a later empty field keeping the earlier value."""
    l = tables.post_listing(spark, d)
    seq = listing_seq(l)
    rows = l.select(
        "id", "run_id", "fetched_at",
        F.col("subreddit.display_name").alias("subreddit"),
        F.col("author.name").alias("author"),
        "title", "selftext", "url", "score", "num_comments", "over_18", "upvote_ratio",
        epoch_to_timestamp("created_utc").alias("created_at"),
        seq.alias(SEQ),
    )
    keep = ["author", "title", "selftext", "url", "created_at"]
    last = ["subreddit", "score", "num_comments", "over_18", "upvote_ratio"]
    # A post is fetched by few runs, so their set stays small and one grouping does it all.
    fetches = {"fetches": F.size(F.collect_set("run_id")).cast("long"), "last_fetched_at": F.max("fetched_at")}
    return collapse_writes(with_write_seq(rows, F.col(SEQ), keep), ["id"], last, keep, fetches).select(
        "id", "subreddit", "author", "title", "selftext", "url", "score", "num_comments",
        "over_18", "upvote_ratio", "created_at", "fetches", "last_fetched_at",
    )


# Reference SQL (DuckDB) for the listing reports.
_TRACKED = "(SELECT subreddit FROM communities WHERE tracked)"

ESTIMATE_POST_VOTES_SQL = """
SELECT run_id, id, struct_extract(subreddit, 'display_name') AS subreddit, score, upvote_ratio,
       score AS upvotes, score / NULLIF(upvote_ratio, 0) - score AS downvotes
FROM post_listing
"""

SKIP_KNOWN_POSTS_SQL = """
SELECT * FROM post_listing l WHERE NOT EXISTS (SELECT 1 FROM forum_posts p WHERE p.id = l.id)
"""

SKIP_KNOWN_COMMENTS_SQL = """
SELECT * FROM comment_listing l WHERE NOT EXISTS (SELECT 1 FROM forum_comments c WHERE c.id = l.id)
"""

_REJECTS_SQL = """
SELECT * FROM (
  SELECT run_id, listing_pos, id, struct_extract(subreddit, 'display_name') AS subreddit,
         CASE WHEN struct_extract(subreddit, 'display_name') IS NULL
                OR struct_extract(subreddit, 'display_name') NOT IN {tracked} THEN 'untracked'
              WHEN created_utc IS NULL THEN 'no_created_utc'
              WHEN listing_pos > {limit} THEN 'beyond_limit' END AS reason
  FROM {table})
WHERE reason IS NOT NULL
"""
POST_LISTING_REJECTS_SQL = _REJECTS_SQL.format(tracked=_TRACKED, limit=2000, table="post_listing")
COMMENT_LISTING_REJECTS_SQL = _REJECTS_SQL.format(tracked=_TRACKED, limit=10000, table="comment_listing")

LISTING_INGEST_COUNTS_SQL = f"""
SELECT 'post' AS kind, run_id, struct_extract(subreddit, 'display_name') AS subreddit, count(*) AS n
FROM post_listing
WHERE created_utc IS NOT NULL AND listing_pos <= 2000 AND struct_extract(subreddit, 'display_name') IN {_TRACKED}
GROUP BY 1, 2, 3
UNION ALL
SELECT 'comment' AS kind, run_id, struct_extract(subreddit, 'display_name') AS subreddit, count(*) AS n
FROM comment_listing
WHERE created_utc IS NOT NULL AND listing_pos <= 10000 AND struct_extract(subreddit, 'display_name') IN {_TRACKED}
GROUP BY 1, 2, 3
"""

KEY_COLLISION_REPORT_SQL = """
SELECT struct_extract(subreddit, 'display_name') AS subreddit, to_timestamp(trunc(created_utc)) AS api_timestamp,
       count(DISTINCT id) AS n_ids, list_sort(list(DISTINCT id)) AS ids, count(*) AS n_rows
FROM post_listing WHERE created_utc IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT id) >= 2
"""

POST_REFETCH_CHANGES_SQL = """
SELECT id, fetches, f.fetched_at AS first_fetched_at, l.fetched_at AS last_fetched_at,
       f.score AS score_first, l.score AS score_last, f.num_comments AS comments_first,
       l.num_comments AS comments_last, l.score - f.score AS score_change
FROM (
  SELECT id, count(DISTINCT run_id) AS fetches,
         arg_min({'fetched_at': fetched_at, 'score': score, 'num_comments': num_comments}, run_id) AS f,
         arg_max({'fetched_at': fetched_at, 'score': score, 'num_comments': num_comments}, run_id) AS l
  FROM post_listing GROUP BY id)
"""

LATEST_POST_VERSIONS_SQL = """
WITH s AS (SELECT *, {'r': run_id, 'p': listing_pos} AS seq FROM post_listing)
SELECT id, last.subreddit, author, title, selftext, url, last.score, last.num_comments, last.over_18,
       last.upvote_ratio, to_timestamp(trunc(created)) AS created_at, fetches, last_fetched_at
FROM (
  SELECT id,
         arg_max({'subreddit': struct_extract(subreddit, 'display_name'), 'score': score,
                  'num_comments': num_comments, 'over_18': over_18, 'upvote_ratio': upvote_ratio}, seq) AS last,
         arg_max(struct_extract(author, 'name'), seq) FILTER (WHERE struct_extract(author, 'name') IS NOT NULL) AS author,
         arg_max(title, seq) FILTER (WHERE title IS NOT NULL) AS title,
         arg_max(selftext, seq) FILTER (WHERE selftext IS NOT NULL) AS selftext,
         arg_max(url, seq) FILTER (WHERE url IS NOT NULL) AS url,
         arg_max(created_utc, seq) FILTER (WHERE created_utc IS NOT NULL) AS created,
         count(DISTINCT run_id) AS fetches, max(fetched_at) AS last_fetched_at
  FROM s GROUP BY id)
"""
