"""Stored Parquet tables that a write replaces only once it is complete.

Overwriting a table in place while a job reads it would destroy it, so every
write goes to a new folder ``<root>/<table>/v=<n>``. Readers take the newest one
that holds the ``_SUCCESS`` marker of Spark's job commit; a write that fails
leaves the table as it was. One writer per table is assumed.

``DayTable`` is for streams: a table divided by day, of which a batch rewrites
only the days that it touches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DAY = "day"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Smaller than Spark's default for tables that hold texts and hashes.
COMPRESSION = "zstd"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, list[str]] = {}
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def complete(self, path: str) -> bool:
        """Whether Spark finished writing the folder ``path``."""
        return self._files.exists(self._path(f"{path}/_SUCCESS"))

    def folders(self, table: str, prefix: str) -> list[str]:
        """The table's folders whose names start with ``prefix``, in order."""
        found = self._files.globStatus(self._path(f"{self.root}/{table}/{prefix}*")) or []
        return sorted(f"{self.root}/{table}/{status.getPath().getName()}" for status in found)

    def current_path(self, table: str) -> str | None:
        done = [path for path in self.folders(table, "v=") if self.complete(path)]
        return done[-1] if done else None

    def exists(self, table: str) -> bool:
        return self.current_path(table) is not None

    def read(self, table: str) -> DataFrame:
        path = self.current_path(table)
        if path is None:
            raise FileNotFoundError(f"table {table!r} has no complete version under {self.root}")
        return self.spark.read.parquet(path)

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the table's next version and return it as read back, without the lineage of its job."""
        versions = self.folders(table, "v=")
        number = int(versions[-1].rpartition("=")[2]) + 1 if versions else 1
        path = f"{self.root}/{table}/v={number:08d}"
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        self._written.setdefault(table, []).append(path)
        return self.spark.read.parquet(path)

    def once(self, table: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The table, made and written only if it is not there yet: a job that runs again goes on where it stopped."""
        return self.read(table) if self.exists(table) else self.write(table, make())

    def drop_written(self, table: str) -> None:
        """Remove what this object itself has written of ``table``."""
        for path in self._written.pop(table, []):
            self._files.delete(self._path(path), True)


def day_of(time: Column) -> Column:
    """The UTC date of ``time``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


class DayTable:
    """A Parquet table divided by ``day``, the UTC date of its column ``time``."""

    def __init__(self, store: TableStore, name: str, time: str):
        self.store, self.name, self.time = store, name, time
        self.path = f"{store.root}/{name}"

    def started(self) -> bool:
        return self.store.complete(self.path)

    def days(self, rows: DataFrame) -> list[dt.date]:
        """The days that ``rows`` fall in: a few for a batch, and never more than the table's days."""
        return [r[0] for r in rows.select(day_of(F.col(self.time))).distinct().collect()]

    def read(self, days: list[dt.date] | None = None) -> DataFrame | None:
        """The table, or only the files of ``days``; None while it holds no row."""
        if not self.started() or not self.store.folders(self.name, f"{DAY}="):
            return None
        spark = self.store.spark
        # The folders are listed by one task a core. Spark's default is a task for each, which costs more than the listing.
        given = spark.conf.get(LISTING_TASKS)
        spark.conf.set(LISTING_TASKS, spark.sparkContext.defaultParallelism)
        try:
            rows = spark.read.parquet(self.path)
        finally:
            spark.conf.set(LISTING_TASKS, given)
        return rows if days is None else rows.filter(F.col(DAY).isin(days))

    def by_time(self, rows: DataFrame, *then: str) -> DataFrame:
        """``rows`` dealt out by ranges of time, and of the columns ``then`` within a time.

        A task gets a few whole days, or a part of a day with very many rows, so
        ``replace_days`` writes few files a day. Rows that agree in all these
        columns meet in one task: grouping by them needs no further shuffle.
        """
        return rows.repartitionByRange(self.time, *then)

    def replace_days(self, batch: str, make: Callable[[], DataFrame]) -> None:
        """Give the days in ``make()`` the rows that it returns, dealt out by time; all other days keep their files.

        Spark replaces one day's folder after another. The rows are written
        apart before that, so a batch that runs again after a stop in between
        finds them whole, although the table is not. The first write has no
        days to lose: until it is complete the table counts as empty.
        """

        def rows() -> DataFrame:
            return make().withColumn(DAY, day_of(F.col(self.time)))

        def write(df: DataFrame, mode: str) -> None:
            writer = df.write.mode("overwrite").partitionBy(DAY).option("partitionOverwriteMode", mode)
            writer.parquet(self.path, compression=COMPRESSION)

        if not self.started():
            write(rows(), "static")
            return
        apart = f"{self.name}_batches/{batch}"
        write(self.store.once(apart, rows), "dynamic")
        self.store.drop_written(apart)
