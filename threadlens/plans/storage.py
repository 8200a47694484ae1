"""Where jobs keep their stored tables."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

from threadlens.settings import shared_dir
from threadlens.sources.store import TableStore

# Bumped whenever a stored state's columns change, so a new layout never merges
# with state written by an older one.
STORE_LAYOUT = 7


def store_for(spark: SparkSession, tables_dir: str) -> TableStore:
    """The versioned store of the tables in ``tables_dir``.

    It lives in the session's shared folder (``spark.checkpoint.dir``), one
    namespace per input folder, so every executor and a restarted driver see it.
    """
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{shared_dir(spark)}/threadlens-store/layout-{STORE_LAYOUT}/{tag}")


def new_run(spark: SparkSession, tables_dir: str, job: str) -> TableStore:
    """A store for one run of a job that writes several tables.

    The tables that the run reads stay as they are, and its own count once all
    of them are written. A run that stopped goes on if it gets the same store again.
    """
    return TableStore(spark, f"{store_for(spark, tables_dir).root}/runs/{job}-{uuid.uuid4().hex}")
