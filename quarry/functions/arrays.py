"""Array helpers for arrays that stand for sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_set(arr: Column | str) -> Column:
    """Distinct non-null elements of ``arr`` sorted ascending; null becomes an empty array."""
    c = F.col(arr) if isinstance(arr, str) else arr
    return F.array_sort(F.array_distinct(F.filter(F.coalesce(c, F.array().cast("array<string>")), lambda x: x.isNotNull())))
