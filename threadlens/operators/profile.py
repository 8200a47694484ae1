"""Numeric and categorical profiles: counts by period, density, summaries."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.functions.timeparts import calendar_part
from threadlens.operators.words import attach_one_row
from threadlens.settings import ensure_checkpoint_dir


def count_by(df: DataFrame, col: str) -> DataFrame:
    """(col, count), largest first, ties by value."""
    return df.groupBy(col).count().orderBy(F.desc("count"), F.asc(col))


def count_by_period(df: DataFrame, ts_col: str, period: str) -> DataFrame:
    """(period, count) grouped on a calendar part of ``ts_col``; empty periods absent."""
    return df.groupBy(calendar_part(ts_col, period).cast("int").alias(period)).count()


def kernel_density(
    spark: SparkSession,
    df: DataFrame,
    value_col: str,
    bandwidth: float = 0.4,
    start: float = -2.0,
    step: float = 0.1,
    points: int = 1020,
) -> DataFrame:
    """Gaussian kernel density of ``value_col`` at ``points`` grid points.

    f(x) = sum_v exp(-((x - v) / h)^2 / 2) / (n h sqrt(2 pi)); nulls are skipped
    and values off the grid still count in n. Values are first counted per
    distinct value. A term exp(-z^2/2) is exactly 0.0 in double precision once
    |z| > 38.6, so each distinct value only needs the grid points within 40
    bandwidths of it: a bounded range per value instead of a cross product
    with the grid. The sums are identical to the full product.
    """
    h = float(bandwidth)
    reach = int(math.ceil(40 * h / step))
    counts = df.select(F.col(value_col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    counts = counts.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    n = counts.agg(F.sum("c").alias("n"))
    centre = F.round((F.col("v") - start) / step).cast("long")
    lo = F.greatest(centre - reach, F.lit(0))
    hi = F.least(centre + reach, F.lit(points - 1))
    near = counts.filter((centre + reach >= 0) & (centre - reach <= points - 1)).select(
        "v", "c", F.explode(F.sequence(lo, hi)).alias("i")
    )
    x = F.lit(start) + F.col("i") / (1.0 / step)
    term = F.col("c") * F.exp(-F.pow((x - F.col("v")) / h, 2) / 2.0)
    sums = near.groupBy("i").agg(F.sum(term).alias("s"))
    grid = spark.range(points).withColumnRenamed("id", "i")
    norm = F.col("n") * h * math.sqrt(2 * math.pi)
    out = attach_one_row(grid.join(sums, "i", "left"), n)
    return out.select(
        (F.lit(start) + F.col("i") / (1.0 / step)).alias("x"),
        F.when(F.col("n") > 0, F.coalesce(F.col("s"), F.lit(0.0)) / norm).alias("density"),
    )


def describe_numeric(df: DataFrame, col: str) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles, max."""
    c = F.col(col)
    out = df.agg(
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).cast("double").alias("min"),
        F.max(c).cast("double").alias("max"),
    )
    quartiles = exact_quantiles(df, col, {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return attach_one_row(out, quartiles).select("count", "mean", "std", "min", "q25", "q50", "q75", "max")


def exact_quantiles(df: DataFrame, col: str, shares: dict[str, float]) -> DataFrame:
    """One row with the quantile of each share, interpolated linearly between neighbouring values; null without values.

    Equal values are counted first. The distinct values are range-partitioned,
    and the partitions' totals, one row each, tell where each of them begins in
    the sorted order. No task or buffer holds all distinct values.
    """
    counts = df.select(F.col(col).cast("double").alias("v")).filter("v IS NOT NULL").groupBy("v").agg(F.count("*").alias("n"))
    ensure_checkpoint_dir(df.sparkSession)
    placed = counts.orderBy("v").withColumn("part", F.spark_partition_id()).checkpoint()
    parts = placed.groupBy("part").agg(F.sum("n").alias("rows"))
    before = F.coalesce(F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before.alias("before"), F.sum("rows").over(Window.partitionBy()).alias("total"))
    until = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("v"))
    values = placed.join(F.broadcast(parts), "part").withColumn("until", until)

    def quantile(share: float) -> Column:
        at = (F.col("total") - 1) * share
        low, high = (F.min(F.when(F.col("until") > edge, F.col("v"))) for edge in (F.floor(at), F.ceil(at)))
        part = F.max(at - F.floor(at))
        return F.when(part == 0, low).otherwise(low + (high - low) * part)

    return values.agg(*[quantile(share).alias(name) for name, share in shares.items()])


def describe_text(df: DataFrame, col: str) -> DataFrame:
    """count, unique, top (most frequent, ties by smallest value) and freq of a text column."""
    per_value = df.filter(F.col(col).isNotNull()).groupBy(col).count()
    out = per_value.agg(
        F.sum("count").cast("long").alias("count"),
        F.count(F.lit(1)).cast("long").alias("unique"),
        F.min_by(F.col(col), F.struct(-F.col("count"), F.col(col))).alias("top"),
        F.max("count").cast("long").alias("freq"),
    )
    return out
