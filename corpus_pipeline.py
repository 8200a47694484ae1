"""From raw documents to token files: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps, in the columns of ``docs``; the last one returns what the written files
hold. ``run`` applies them in order to the ``documents`` table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.decontamination import drop_contaminated
from threadlens.llm.mixing import mix_documents
from threadlens.llm.quality import keep_good_documents
from threadlens.llm.queries import MIX_WEIGHTS, token_file_digests
from threadlens.llm.simhash_dedup import keep_one_of_each
from threadlens.settings import shared_dir, table_path


def quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules, learned from ``labels``, reject."""
    return keep_good_documents(docs, spark.read.parquet(table_path(tables_dir, "labels")), threshold=0.3)


def near_deduplication(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs, shingle=4, distance=4)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of ``benchmark``."""
    return drop_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share; rows come shard by shard, shuffled."""
    return mix_documents(docs, MIX_WEIGHTS, most_repeats=3)


def token_output(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token ids to seekable files and return each document's place, length and checksum there.

    ``docs`` are read from Parquet files, and their order there, as the mix dealt them, is kept.
    """
    return token_file_digests(docs, order=[F.col("_metadata.file_path"), F.col("_metadata.row_index")])


STAGES = [
    ("quality classifier", quality_classifier),
    ("near deduplication", near_deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("token output", token_output),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each stage's result is stored in the shared folder and read back by the next."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
