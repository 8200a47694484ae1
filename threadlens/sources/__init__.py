"""Readers for the given tables and raw inputs, and the versioned table store."""

from threadlens.sources.readers import (
    read_archive,
    read_comment_listing,
    read_post_listing,
    read_table,
    stream_listing,
)
from threadlens.sources.store import TableStore

__all__ = [
    "TableStore",
    "read_archive",
    "read_comment_listing",
    "read_post_listing",
    "read_table",
    "stream_listing",
]
