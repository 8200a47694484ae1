"""Reports compared with their reference SQL on DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from threadlens.plans import activity, archive, erasure, history, ingest, links, rebuild, sentiment, trends

CASES = {
    "count_posts_by_subreddit": (activity.count_posts_by_subreddit, activity.COUNT_POSTS_BY_SUBREDDIT_SQL),
    "count_comments_by_subreddit": (activity.count_comments_by_subreddit, activity.COUNT_COMMENTS_BY_SUBREDDIT_SQL),
    "posts_by_year": (activity.posts_by_year, activity.POSTS_BY_YEAR_SQL),
    "posts_by_month": (activity.posts_by_month, activity.POSTS_BY_MONTH_SQL),
    "posts_by_day_of_month": (activity.posts_by_day_of_month, activity.POSTS_BY_DAY_OF_MONTH_SQL),
    "posts_by_weekday": (activity.posts_by_weekday, activity.POSTS_BY_WEEKDAY_SQL),
    "posts_by_hour": (activity.posts_by_hour, activity.POSTS_BY_HOUR_SQL),
    "comments_by_hour": (activity.comments_by_hour, activity.COMMENTS_BY_HOUR_SQL),
    "comment_calendar_counts": (activity.comment_calendar_counts, activity.COMMENT_CALENDAR_COUNTS_SQL),
    "comment_upvote_density": (activity.comment_upvote_density, activity.COMMENT_UPVOTE_DENSITY_SQL),
    "score_density": (activity.score_density, activity.SCORE_DENSITY_SQL),
    "num_comments_density": (activity.num_comments_density, activity.NUM_COMMENTS_DENSITY_SQL),
    "score_comment_pairs": (activity.score_comment_pairs, activity.SCORE_COMMENT_PAIRS_SQL),
    "scored_post_count": (activity.scored_post_count, activity.SCORED_POST_COUNT_SQL),
    "mean_comment_sentiment_by_subreddit": (activity.mean_comment_sentiment_by_subreddit, activity.MEAN_COMMENT_SENTIMENT_SQL),
    "hourly_sentiment_by_subreddit": (activity.hourly_sentiment_by_subreddit, activity.HOURLY_SENTIMENT_SQL),
    "comments_per_post": (activity.comments_per_post, activity.COMMENTS_PER_POST_SQL),
    "orphan_comments": (activity.orphan_comments, activity.ORPHAN_COMMENTS_SQL),
    "author_activity": (activity.author_activity, activity.AUTHOR_ACTIVITY_SQL),
    "daily_activity_by_subreddit": (activity.daily_activity_by_subreddit, activity.DAILY_ACTIVITY_SQL),
    "deleted_share_by_subreddit": (activity.deleted_share_by_subreddit, activity.DELETED_SHARE_SQL),
    "comment_sentiment_by_post": (sentiment.comment_sentiment_by_post, sentiment.COMMENT_SENTIMENT_BY_POST_SQL),
    "estimate_post_votes": (ingest.estimate_post_votes, ingest.ESTIMATE_POST_VOTES_SQL),
    "skip_known_posts": (ingest.skip_known_posts, ingest.SKIP_KNOWN_POSTS_SQL),
    "skip_known_comments": (ingest.skip_known_comments, ingest.SKIP_KNOWN_COMMENTS_SQL),
    "post_listing_rejects": (ingest.post_listing_rejects, ingest.POST_LISTING_REJECTS_SQL),
    "comment_listing_rejects": (ingest.comment_listing_rejects, ingest.COMMENT_LISTING_REJECTS_SQL),
    "listing_ingest_counts": (ingest.listing_ingest_counts, ingest.LISTING_INGEST_COUNTS_SQL),
    "key_collision_report": (ingest.key_collision_report, ingest.KEY_COLLISION_REPORT_SQL),
    "post_refetch_changes": (ingest.post_refetch_changes, ingest.POST_REFETCH_CHANGES_SQL),
    "latest_post_versions": (ingest.latest_post_versions, ingest.LATEST_POST_VERSIONS_SQL),
    "erase_deleted_content": (erasure.erase_deleted_content, erasure.ERASE_DELETED_CONTENT_SQL),
    "rebuild_posts_by_id": (rebuild.rebuild_posts_by_id, rebuild.REBUILD_POSTS_BY_ID_SQL),
    "missing_comments_by_post": (activity.missing_comments_by_post, activity.MISSING_COMMENTS_BY_POST_SQL),
    "text_edit_history": (history.text_edit_history, history.TEXT_EDIT_HISTORY_SQL),
    "linked_sites_by_subreddit": (links.linked_sites_by_subreddit, links.LINKED_SITES_BY_SUBREDDIT_SQL),
    "archive_rejects": (archive.archive_rejects, archive.ARCHIVE_REJECTS_SQL),
    "archive_score_summary": (archive.archive_score_summary, archive.ARCHIVE_SCORE_SUMMARY_SQL),
    "archive_post_summary": (archive.archive_post_summary, archive.ARCHIVE_POST_SUMMARY_SQL),
    "post_trend_series": (trends.post_trend_series, trends.POST_TREND_SERIES_SQL),
    "comment_trend_series": (trends.comment_trend_series, trends.COMMENT_TREND_SERIES_SQL),
    "latest_trend_per_subreddit": (trends.latest_trend_per_subreddit, trends.LATEST_TREND_SQL),
    "rolling_post_scores_10m": (trends.rolling_post_scores_10m, trends.ROLLING_POST_SCORES_10M_SQL),
    "latest_comment_trend_per_subreddit": (trends.latest_comment_trend_per_subreddit, trends.LATEST_COMMENT_TREND_SQL),
    "rolling_comment_scores_10m": (trends.rolling_comment_scores_10m, trends.ROLLING_COMMENT_SCORES_10M_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    fn, sql = CASES[name]
    folder = data_dir(scale)
    got = fn(spark, folder)
    want = duck(folder).execute(sql).fetchall()
    assert_same_rows(got.collect(), want)
