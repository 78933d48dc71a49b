"""URL path handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def path_segments(url: Column) -> Column:
    """Parts of ``url`` between slashes, empty parts dropped; ``.`` and query
    strings stay parts. No decoding and no case folding."""
    return F.filter(F.split(url, "/", -1), lambda p: p != "")
