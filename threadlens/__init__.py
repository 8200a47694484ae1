"""threadlens: Spark jobs and DataFrame operators for discussion-forum analytics.

The package ingests landed post and comment listings into keyed tables, backfills
posts from a CSV export, cleans text, scores sentiment against a word list, keeps
trailing sentiment averages per community, and profiles activity, text and words.
Every operator takes and returns DataFrames so Catalyst plans each job as a whole.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
