"""Running a file stream until the landed files are consumed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def finish(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process every file landed so far, batch by batch, then stop.

    Progress and state live in ``checkpoint``; a later call resumes after the
    last committed batch.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_available(stream: DataFrame, apply_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Give every batch of the landed files to ``apply_batch``."""
    finish(stream.writeStream.foreachBatch(apply_batch), checkpoint)
