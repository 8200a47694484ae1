"""Trailing means over a value-based time frame, skew-proof and exact.

For each row at second t the mean of ``value`` over the rows of its group with
time in [t - width, t] (both ends closed, whole seconds, one output row per input
row, nulls skipped, an all-null frame gives null).

A plain ``RANGE`` window partitioned by the group sends a whole community to one
task, and Spark re-aggregates a sliding frame for every row, which is quadratic
in the frame size. Instead:

* time is cut into buckets as wide as the frame, and the window is partitioned
  by (group, bucket), so a busy community spreads over many tasks;
* each row enters its own bucket, and is copied into the next bucket twice: as
  an entry at t and as an exit (negated) at t + width + 1;
* a running sum (unbounded preceding to current row, linear time) over the
  events of a (group, bucket) partition then equals the frame sum at every
  original row, because a frame never reaches back further than one bucket.

Sums run in DECIMAL, so they are exact and do not depend on row order or
partitioning; the mean is divided once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DEC = "decimal(28,20)"


def trailing_sums(
    df: DataFrame,
    group_cols: list[str],
    time_col: str,
    values: dict[str, Column],
    width_seconds: int,
) -> DataFrame:
    """Add ``_sum_<name>`` and ``_n_<name>`` for each value: its exact sum and
    non-null count over the rows of the group with time in [t - width, t]."""
    w = int(width_seconds)
    payload = [c for c in df.columns if c not in group_cols]
    t = F.unix_seconds(F.col(time_col))
    bucket = F.floor(t / w)
    names = list(values)

    def event(b: Column, at: Column, sign: int, out: bool) -> Column:
        fields = [b.alias("b"), at.alias("at"), F.lit(out).alias("out")]
        for name in names:
            v = values[name].cast(_DEC)
            n = F.when(values[name].isNotNull(), F.lit(1)).otherwise(F.lit(0))
            fields.append((v if sign > 0 else -v).alias(f"v_{name}"))
            fields.append((n if sign > 0 else -n).alias(f"n_{name}"))
        return F.struct(*fields)

    events = df.select(
        *group_cols,
        *payload,
        F.explode(
            F.array(
                event(bucket, t, 1, True),
                event(bucket + 1, t, 1, False),
                event(bucket + 1, t + w + 1, -1, False),
            )
        ).alias("_e"),
    )
    # Copies carry only what the running sums need.
    events = events.select(
        *group_cols,
        *[F.when(F.col("_e.out"), F.col(c)).alias(c) for c in payload],
        F.col("_e.b").alias("_b"),
        F.col("_e.at").alias("_at"),
        F.col("_e.out").alias("_out"),
        *[F.col(f"_e.v_{n}").alias(f"_dv_{n}") for n in names],
        *[F.col(f"_e.n_{n}").alias(f"_dn_{n}") for n in names],
    )
    frame = (
        Window.partitionBy(*group_cols, "_b")
        .orderBy("_at")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = []
    for n in names:
        sums.append(F.sum(f"_dv_{n}").over(frame).alias(f"_sum_{n}"))
        sums.append(F.sum(f"_dn_{n}").over(frame).alias(f"_n_{n}"))
    summed = events.select("*", *sums).filter(F.col("_out"))
    return summed.select(*df.columns, *[f"_{k}_{n}" for n in names for k in ("sum", "n")])


def mean_of(name: str) -> Column:
    """The mean from ``trailing_sums`` columns, as double; null over an all-null frame."""
    s, n = F.col(f"_sum_{name}"), F.col(f"_n_{name}")
    return F.when(n > 0, (s / n.cast("decimal(20,0)")).cast("double"))


def trailing_mean(
    df: DataFrame,
    group_cols: list[str],
    time_col: str,
    value_col: str,
    width_seconds: int,
    out_col: str,
) -> DataFrame:
    """Add ``out_col`` (double): trailing mean of ``value_col`` over ``width_seconds``."""
    summed = trailing_sums(df, group_cols, time_col, {"m": F.col(value_col)}, width_seconds)
    return summed.select(*df.columns, mean_of("m").alias(out_col))


def trailing_mean_plain_window(
    df: DataFrame,
    group_cols: list[str],
    time_col: str,
    value_col: str,
    width_seconds: int,
    out_col: str,
) -> DataFrame:
    """The same mean as a plain ``RANGE`` window; kept for cross-checks on small data."""
    frame = (
        Window.partitionBy(*group_cols)
        .orderBy(F.unix_seconds(F.col(time_col)))
        .rangeBetween(-int(width_seconds), 0)
    )
    return df.withColumn(out_col, F.avg(F.col(value_col).cast("double")).over(frame))
