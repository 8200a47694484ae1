"""Global positions over a total order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned by the sort (``orderBy``), each task numbers
its rows in order, and a table of per-partition counts, one row per partition,
turns local numbers into global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.settings import ensure_checkpoint_dir


def global_position(df: DataFrame, order: list[Column], out_col: str = "position", kind: str = "int") -> DataFrame:
    """Add ``out_col`` (1-based) following ``order``, which must be a total order.

    ``kind`` is its type: ``long`` for tables that may pass two billion rows.
    """
    ranked = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # Pin the sorted, numbered rows so both uses below see the same partitions.
    ensure_checkpoint_dir(df.sparkSession)
    ranked = ranked.checkpoint(eager=True)
    per_part = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offsets = per_part.select(
        "_pid",
        (F.sum("_c").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    out = ranked.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    pos = F.coalesce(F.col("_off"), F.lit(0)) + local + 1
    return out.withColumn(out_col, pos.cast(kind)).drop("_pid", "_mid", "_off")
