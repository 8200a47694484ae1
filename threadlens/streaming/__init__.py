"""Streaming jobs: listings, scores and activity kept current as files land.

Each job reads landed files with a declared schema through Structured
Streaming, which keeps its progress and state in a checkpoint. Tables are
divided by day, and a batch merges its rows into the days they fall in. Merges
are keyed by explicit write order, never by arrival, and merging a batch again
changes nothing, so any batching, and a restart at any point, ends at the same
tables as the batch jobs.
"""
