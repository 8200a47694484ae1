"""Scans of stored tables, landed listings and the CSV post export.

Parquet is the default format. Listings may also be landed as JSON lines and the
archive as CSV; in every case the declared schema is applied on read, so a
malformed file cannot silently change column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens import schemas
from threadlens.settings import table_path


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read ``<tables_dir>/<name>.<fmt>``; with a schema the columns are fixed."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    path = table_path(tables_dir, name) if fmt == "parquet" else f"{tables_dir.rstrip('/')}/{name}"
    df = reader.load(path)
    if schema is not None and fmt == "parquet":
        df = df.select(*schema.fieldNames())
    return df


def keyed_table(spark: SparkSession, tables_dir: str | None, name: str, stored_name: str) -> DataFrame:
    """A stored keyed table, or an empty one of its declared schema when absent.

    ``stored_name`` is the logical table (``posts``, ``posts_sentiment_score``...)
    whose schema applies; ``name`` is the file that holds it.
    """
    schema, _ = schemas.KEYED_TABLES[stored_name]
    if tables_dir is None:
        return spark.createDataFrame([], schema)
    jvm = spark.sparkContext._jvm
    path = table_path(tables_dir, name)
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return spark.createDataFrame([], schema)
    return read_table(spark, tables_dir, name, schema)


def read_post_listing(spark: SparkSession, tables_dir: str, name: str = "post_listing", fmt: str = "parquet") -> DataFrame:
    """Landed post listing pages with the declared listing schema."""
    return read_table(spark, tables_dir, name, schemas.POST_LISTING, fmt)


def read_comment_listing(spark: SparkSession, tables_dir: str, name: str = "comment_listing", fmt: str = "parquet") -> DataFrame:
    """Landed comment listing pages with the declared listing schema."""
    return read_table(spark, tables_dir, name, schemas.COMMENT_LISTING, fmt)


def read_archive(spark: SparkSession, tables_dir: str, name: str = "post_archive", fmt: str = "parquet") -> DataFrame:
    """The historical post export, every field as text.

    For CSV the reader keeps quoted line breaks, commas and doubled quotes inside
    one field and treats only empty fields as missing; markers such as ``NA`` are
    handled by the archive load, not by the reader.
    """
    if fmt == "csv":
        raw = (
            spark.read.schema(schemas.POST_ARCHIVE)
            .option("header", True)
            .option("multiLine", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("emptyValue", "")
            .csv(f"{tables_dir.rstrip('/')}/{name}")
        )
        # The export has no nulls: a missing value is an empty field.
        return raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in schemas.POST_ARCHIVE.fieldNames()])
    return read_table(spark, tables_dir, name, schemas.POST_ARCHIVE, fmt)


def stream_listing(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read landed listing files under ``tables_dir`` as a stream.

    Files named ``<name>.<fmt>`` (or any file inside a ``<name>.<fmt>`` folder)
    are picked up as they land; the declared schema is applied.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    path = table_path(tables_dir, name) if fmt == "parquet" else f"{tables_dir.rstrip('/')}/{name}"
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return reader.load(path)
    return reader.option("pathGlobFilter", jpath.getName()).load(str(jpath.getParent()))
