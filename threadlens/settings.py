"""Session-level settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Lookup tables (stop words, lexicons) at most this long are shipped inside the
# plan as literal maps; longer ones are joined instead.
LITERAL_LOOKUP_LIMIT = 50_000
# Scans of fewer partitions than this are dealt out again before slow text work.
TEXT_PARTITIONS = 8


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their stored tables and streaming checkpoints below it, so an
    executor or driver restart finds them again. The setting is read, never
    invented: a session without it cannot run the writing jobs.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: stored times are UTC instants and
    calendar parts (hour, day, weekday) are taken in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def spread(df: DataFrame, partitions: int = TEXT_PARTITIONS) -> DataFrame:
    """Spread a scan that came back in fewer than ``partitions`` partitions.

    CPU-heavy text work on a single small file would otherwise run in one task.
    Inputs that already span as many partitions (every large table) are left as
    they are, so they pay no extra shuffle.
    """
    return df.repartition(partitions) if df.rdd.getNumPartitions() < partitions else df


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext's reliable checkpoints at the shared folder if it has none.

    ``spark.checkpoint.dir`` set after the context started is not picked up by
    ``DataFrame.checkpoint``; this applies it.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/threadlens-checkpoints")
