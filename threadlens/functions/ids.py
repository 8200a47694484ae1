"""Deterministic row ids.

Ids are UUID-formatted MD5 digests of a namespace and the row's identity, so a
recomputed task (after a lost executor) or a rerun of the same input yields the
same ids, while a different write of the same key yields a different one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_uuid(namespace: str, *parts: Column | str) -> Column:
    """UUID-formatted md5 of ``namespace`` and the given columns (nulls allowed)."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    digest = F.md5(
        F.concat_ws(
            "\x1f",
            F.lit(namespace),
            *[F.coalesce(c.cast("string"), F.lit("\x00")) for c in cols],
        )
    )
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )
