"""Bounds on what is broadcast and on what a task holds at once.

Spark estimates a table's size from its files, which for a few columns of small
numbers keeps joins with large texts from being broadcast that could be.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a few numbers each, some tens of MB.
SMALL_ROWS = 1_000_000


def is_small(written: DataFrame) -> bool:
    """Whether a written table of narrow rows can be sent to every executor."""
    return written.count() <= SMALL_ROWS


def broadcast_if_small(written: DataFrame) -> DataFrame:
    """``written`` marked for broadcast if it is small; else Spark joins it by shuffling both sides."""
    return F.broadcast(written) if is_small(written) else written


#: Documents in a batch that goes to Python.
TEXT_ROWS = 1000


@contextmanager
def text_batches(spark: SparkSession) -> Iterator[None]:
    """While tables are written within, rows go to Python in batches small enough for texts.

    Spark's usual batches hold up to 10,000 rows, several copies of which are in
    memory at once.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), TEXT_ROWS) if int(before) > 0 else TEXT_ROWS)
    try:
        yield
    finally:
        spark.conf.set(name, before)
