"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

from tests.conftest import data_dir
from threadlens.plans import activity, exploration, sentiment, trends


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_row_at_a_time_python(spark):
    plan = _plan(sentiment.title_sentiment(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" in plan  # NFKD only


def test_series_range_reaches_the_scan(spark):
    plan = _plan(trends.post_trend_series(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(api_timestamp), GreaterThanOrEqual(api_timestamp" in plan


def test_top_words_is_a_top_k(spark):
    plan = _plan(exploration.top_title_words(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_mean_by_community_has_no_sort(spark):
    plan = _plan(sentiment.mean_title_sentiment_by_subreddit(spark, data_dir("sf0.01")))
    assert "Sort " not in plan and "SortAggregate" not in plan


def test_density_has_no_cartesian_product(spark):
    import re

    plan = _plan(activity.score_density(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in plan
    # The only nested-loop join attaches the one-row total (a keyless aggregate).
    one_row = re.findall(r"BroadcastExchange IdentityBroadcastMode.*\n\s*\+- HashAggregate\(keys=\[\]", plan)
    assert plan.count("BroadcastNestedLoopJoin") == len(one_row) == 1


def test_trend_window_is_partitioned_by_time_bucket(spark):
    plan = _plan(trends.trend_rows(trends.tables.post_scores(spark, data_dir("sf0.01")), "post"))
    assert "hashpartitioning(subreddit" in plan and "_b#" in plan.split("hashpartitioning(subreddit")[1].split(")")[0]


def test_per_community_top_k_limits_before_the_shuffle(spark):
    plan = _plan(exploration.top_words_by_subreddit(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_scans_read_only_the_columns_used(spark):
    folder = data_dir("sf0.01")
    assert "ReadSchema: struct<subreddit:string>" in _plan(activity.count_posts_by_subreddit(spark, folder))
    assert "ReadSchema: struct<api_timestamp:timestamp>" in _plan(activity.posts_by_hour(spark, folder))
    assert "ReadSchema: struct<num_comments:int,score:int>" in _plan(activity.score_comment_pairs(spark, folder))
