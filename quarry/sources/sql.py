"""Named tables queried with SQL, with bound parameters instead of formatted text."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def query(spark: SparkSession, text: str, tables: Mapping[str, DataFrame], args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run SQL ``text`` over ``tables`` referenced as ``{name}`` with ``:param`` markers bound from ``args``.

    Tables are passed as DataFrame arguments rather than registered as
    shared session views, so concurrent callers cannot replace each other's
    tables, and values are bound as typed parameters, never spliced into the
    SQL text.
    """
    return spark.sql(text, args=dict(args) if args else None, **dict(tables))
