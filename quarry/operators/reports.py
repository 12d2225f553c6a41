"""Grouped incident reports: counts per key, ordered largest first, and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], counted: str, name: str = "event_count") -> DataFrame:
    """One row per distinct key tuple (null a value of its own) with ``count(counted)``.

    Only rows whose ``counted`` column is not null are counted, so a group
    whose counted column is null reports 0.  Aggregation is partial on the
    map side, so a key holding a third of all rows costs one partial count per
    task rather than a hot reducer.
    """
    return df.groupBy(*keys).agg(F.count(F.col(counted)).alias(name))


def ranked_order(by: str, ties: Sequence[str], descending_ties: bool = False) -> list[Column]:
    """Sort spec: ``by`` descending (nulls last), then ``ties`` ascending with nulls last."""
    first = F.col(by).desc_nulls_last()
    rest = [F.col(c).desc_nulls_last() if descending_ties else F.col(c).asc_nulls_last() for c in ties]
    return [first, *rest]


def ranked(df: DataFrame, by: str, ties: Sequence[str]) -> DataFrame:
    """Order by ``by`` descending, ties broken by ``ties`` ascending, nulls last."""
    return df.orderBy(*ranked_order(by, ties))


def top(df: DataFrame, n: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    ``orderBy(...).limit(n)`` plans as a top-k (each task keeps n rows, one
    task merges them), so the whole input is never sorted.  Numbering the n
    survivors needs one more tiny single-partition step.
    """
    head = df.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias(rank), *head.columns)


def value_at_rank(df: DataFrame, column: str, rank: int) -> int:
    """The ``rank``-th smallest value (from 1, repeats counted) of a bigint column without nulls.

    Finds 16 bits at a time from counts of at most 65,536 ranges, so nothing is
    sorted and no task or driver sees more than those counts.
    """
    found = None
    for shift in (48, 32, 16, 0):
        inside = df if found is None else df.where(F.shiftright(column, shift + 16) == found)
        counts = inside.groupBy(F.shiftright(column, shift).alias("part")).count()
        until = F.sum("count").over(Window.orderBy("part"))
        row = counts.withColumn("until", until).where(F.col("until") >= rank).orderBy("part").first()
        found, rank = row["part"], rank - (row["until"] - row["count"])
    return found
