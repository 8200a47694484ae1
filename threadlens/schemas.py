"""Declared schemas of the stored tables and the raw inputs."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _B, _D, _F, _TS = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.BooleanType(),
    T.DoubleType(),
    T.FloatType(),
    T.TimestampType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POSTS = _struct(
    ("uuid", _S), ("id", _S), ("num_comments", _I), ("name", _S), ("author", _S),
    ("title", _S), ("selftext", _S), ("subreddit", _S), ("score", _I),
    ("over_18", _B), ("url", _S), ("api_timestamp", _TS),
)

COMMENTS = _struct(
    ("uuid", _S), ("id", _S), ("name", _S), ("author", _S), ("body", _S),
    ("subreddit", _S), ("upvotes", _I), ("downvotes", _I), ("over_18", _B),
    ("permalink", _S), ("api_timestamp", _TS), ("submission_id", _S),
)

POST_SCORES = _struct(
    ("post_uid", _S), ("subreddit", _S), ("api_timestamp", _TS), ("sentiment_score_title", _F),
)

COMMENT_SCORES = _struct(
    ("comment_uid", _S), ("subreddit", _S), ("api_timestamp", _TS), ("sentiment_score_title", _F),
)

SCORE_AVERAGES = _struct(
    ("uuid", _S), ("subreddit", _S), ("ingest_timestamp", _TS), ("sentiment_score_avg", _F),
)

_LISTING_HEAD = (
    ("run_id", _L), ("fetched_at", _TS), ("listing_pos", _I), ("id", _S), ("name", _S),
    ("author", _struct(("name", _S))),
)

POST_LISTING = _struct(
    *_LISTING_HEAD,
    ("title", _S), ("selftext", _S), ("subreddit", _struct(("display_name", _S))),
    ("score", _I), ("num_comments", _I), ("over_18", _B), ("created_utc", _D),
    ("url", _S), ("upvote_ratio", _D),
)

COMMENT_LISTING = _struct(
    *_LISTING_HEAD,
    ("body", _S), ("subreddit", _struct(("display_name", _S))),
    ("submission", _struct(("id", _S))), ("ups", _I), ("downs", _I), ("over_18", _B),
    ("created_utc", _D), ("permalink", _S),
)

# Every field of the CSV export is read as text and validated afterwards.
POST_ARCHIVE = _struct(
    ("id", _S), ("num_comments", _S), ("author", _S), ("title", _S), ("post", _S),
    ("subreddit", _S), ("score", _S), ("created_timestamp", _S), ("full_link", _S),
)

COMMUNITIES = _struct(("subreddit", _S), ("tracked", _B))
STOP_WORDS = _struct(("word", _S))
LEXICON = _struct(("token", _S), ("valence", _D), ("kind", _S))

# Stored tables, their keys, and the columns a write may leave unset so the
# stored value survives.
KEYED_TABLES: dict[str, tuple[T.StructType, tuple[str, ...]]] = {
    "posts": (POSTS, ("subreddit", "api_timestamp")),
    "comments": (COMMENTS, ("subreddit", "api_timestamp")),
    "posts_sentiment_score": (POST_SCORES, ("subreddit", "api_timestamp")),
    "comments_sentiment_score": (COMMENT_SCORES, ("subreddit", "api_timestamp")),
    "posts_sentiment_score_avg": (SCORE_AVERAGES, ("subreddit", "ingest_timestamp")),
    "comments_sentiment_score_avg": (SCORE_AVERAGES, ("subreddit", "ingest_timestamp")),
}

POST_KEEP_IF_UNSET = ("name", "author", "title", "selftext", "url")
COMMENT_KEEP_IF_UNSET = ("name", "author", "body", "permalink", "submission_id")
