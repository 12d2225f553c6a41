"""Writers: delimited text, JSON records and Parquet tables, all distributed.

Nothing here gathers rows on the driver: every writer is a Spark write job
that produces one file per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import EXACT_TEXT


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write ``df`` as comma-delimited text with a header line and no index column.

    Text is written exactly: Spark's CSV writer would otherwise trim leading
    and trailing spaces of values and names.  ``single_file`` coalesces to
    one partition; only sensible for small results.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode(mode)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> None:
    """Write ``df`` so that :func:`quarry.sources.tables.read_exact` gives back every row and value.

    Text that holds a delimiter, quote or line break is quoted, with quotes in it
    doubled.  A null is an empty field and an empty text a quoted one.
    """
    df.write.options(**EXACT_TEXT).csv(path, sep=sep, header=header)


def as_json(df: DataFrame, name: str = "json") -> DataFrame:
    """One JSON object text per row, keys named after the columns."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias(name))


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as JSON lines, one object per row."""
    df.write.mode(mode).json(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
