"""Results that several jobs of a session share, such as fitted models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import SparkSession

from quarry.sources.tables import table_files

T = TypeVar("T")

_built: dict[tuple, tuple[list, object]] = {}


def once(spark: SparkSession, root: str, tables: Sequence[str], name: str, build: Callable[[], T]) -> T:
    """``build()``, or what it returned before if the files of ``tables`` are still the same."""
    key = (spark.sparkContext.applicationId, root, name)
    files = [table_files(spark, root, table) for table in tables]
    if key not in _built or _built[key][0] != files:
        _built[key] = (files, build())
    return _built[key][1]


def forget() -> None:
    """Build everything anew from now on."""
    _built.clear()
