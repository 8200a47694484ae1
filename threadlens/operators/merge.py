"""Keyed upserts as set-based merges.

A stored keyed table behaves like a wide-column store: every write is an upsert
on the key; some columns take the last write's value (null included) and some
keep the stored value when a write leaves them unset. Rows are merged by an
explicit write sequence ``_seq`` (a sortable struct), never by arrival order, so
the result does not depend on how rows are partitioned or batched.

For incremental merging each coalesced column has its own sequence, that of the
write that set its current value. ``_seq__<col>`` holds it where it differs from
the row's ``_seq`` and is null elsewhere, so most rows carry one sequence. Merging
is then associative and idempotent: merging a batch twice, or merging two
batches in either order, gives the same rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.ids import stable_uuid
from threadlens.settings import ensure_checkpoint_dir

SEQ = "_seq"
# Sets of keys with at most this many rows are broadcast; Spark joins longer ones by shuffling.
BROADCAST_KEYS = 500_000


def seq_of(c: str) -> str:
    return f"_seq__{c}"


def with_write_seq(df: DataFrame, seq: Column, coalesce_cols: list[str]) -> DataFrame:
    """Tag rows with a write sequence, which is that of all their coalesced columns too."""
    out = df.withColumn(SEQ, seq)
    own = F.lit(None).cast(out.schema[SEQ].dataType)
    return out.withColumns({seq_of(c): own for c in coalesce_cols})


def collapse_writes(
    df: DataFrame, keys: list[str], last_cols: list[str], coalesce_cols: list[str], more: dict[str, Column] | None = None
) -> DataFrame:
    """One row per key: the last write's ``last_cols``, the last non-null ``coalesce_cols``.

    ``more`` names further aggregates over the writes of a key.
    ``df`` carries ``_seq`` and ``_seq__<col>`` columns (see ``with_write_seq``).
    Writes are combined before and after the shuffle, so a key repeated across
    many writes costs one partial row per task. Both steps sort their rows:
    leave out those that no write touches (see ``split_by_written``).
    """
    aggs = [F.max(F.struct(SEQ, *last_cols)).alias("_last")]
    for c in coalesce_cols:
        value = F.struct(F.coalesce(seq_of(c), SEQ).alias("seq"), F.col(c).alias("value"))
        aggs.append(F.max(F.when(F.col(c).isNotNull(), value)).alias(c))
    more = more or {}
    out = df.groupBy(*keys).agg(*aggs, *[v.alias(k) for k, v in more.items()])
    last = F.col("_last")[SEQ]
    return out.select(
        *keys,
        *[F.col("_last")[c].alias(c) for c in last_cols],
        *[F.col(c)["value"].alias(c) for c in coalesce_cols],
        last.alias(SEQ),
        *[F.when(F.col(c)["seq"] != last, F.col(c)["seq"]).alias(seq_of(c)) for c in coalesce_cols],
        *more,
    )


def computed_keys(keys: DataFrame) -> DataFrame:
    """``keys`` computed once, kept in the checkpoint folder, and broadcast by later joins if few."""
    ensure_checkpoint_dir(keys.sparkSession)
    keys = keys.checkpoint()
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def with_keys(df: DataFrame, found: DataFrame, keys: list[str], present: bool = True) -> DataFrame:
    """Rows of ``df`` whose ``keys`` are in ``found``, or those whose keys are not. Null equals null."""
    found = found.select(*[F.col(k).alias(f"_found_{k}") for k in keys])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_found_{k}")) for k in keys])
    return df.join(found, same, "left_semi" if present else "left_anti")


def split_by_written(stored: DataFrame, new: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Stored rows that a merge with ``new`` leaves as they are, and those it has to group.

    The second part holds the keys that ``new`` writes and the keys that
    ``stored`` repeats. They are found from the key columns alone, so the other
    columns of an untouched row are neither sorted nor, if the keys are few,
    shuffled.
    """
    repeated = stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")
    touched = computed_keys(repeated.select(*keys).unionByName(new.select(*keys)).distinct())
    return with_keys(stored, touched, keys, present=False), with_keys(stored, touched, keys)


def assign_write_ids(df: DataFrame, id_col: str, namespace: str, keys: list[str], stored_source: int = 0) -> DataFrame:
    """Keep ids of rows still holding a stored write; give rewritten keys a stable new id.

    The new id hashes the key and the winning write's sequence, so rerunning the
    same input gives the same id and a different write gives a different one.
    """
    new_id = stable_uuid(namespace, *keys, F.to_json(F.col(SEQ)))
    return df.withColumn(
        id_col, F.when(F.col(SEQ)["src"] == stored_source, F.col(id_col)).otherwise(new_id)
    )


def latest_per_key(df: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """One row per key: the one with the greatest ``order``.

    Rows tied on ``order`` are told apart by their own values, so the choice is
    the same however the rows are partitioned or recomputed.
    """
    cols = [c for c in df.columns if c not in keys]
    out = df.groupBy(*keys).agg(F.max(F.struct(order.alias("_order"), *cols)).alias("_row"))
    return out.select(*keys, *[F.col("_row")[c].alias(c) for c in cols]).select(*df.columns)
