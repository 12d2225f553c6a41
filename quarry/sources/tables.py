"""Readers: Parquet tables by name, delimited text, literal request tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.sources.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its declared schema.

    The schema is given, not inferred, so the scan starts without a listing
    pass over the data, and column pruning and filter pushdown reach Parquet.
    """
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def table_files(spark: SparkSession, root: str, name: str) -> list[tuple]:
    """Number, total size, latest time and path hash of a table's files; reads none of them."""
    files = spark.read.format("binaryFile").load(table_path(root, name))
    summary = files.agg(
        F.count("*"),
        F.sum("length"),
        F.max("modificationTime"),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")),
    )
    return [tuple(row) for row in summary.collect()]


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sep: str = ",",
    header: bool = True,
    names: Sequence[str] | None = None,
    check_header: bool = False,
) -> DataFrame:
    """Read delimited text (CSV, tab-separated ``.dat``), header or not.

    With ``schema`` the types are declared; without it they are inferred,
    which costs an extra pass over the files.  ``names`` renames columns by
    position, for headerless files.  ``check_header`` makes Spark match each
    file's header line against the declared column names and fail on a
    mismatch, instead of applying the schema by position.
    """
    reader = spark.read.option("sep", sep).option("header", header).option("mode", "PERMISSIVE")
    if check_header:
        reader = reader.option("enforceSchema", False)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    if names is not None:
        df = df.toDF(*names)
    return df


#: How text is delimited where every value must survive, on both sides.
EXACT_TEXT = {
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
#: Stands for an empty field while parsing, so that a quoted empty text stays text.
_NO_VALUE = "\uffff"


def read_exact(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",", header: bool = True) -> DataFrame:
    """Read delimited text whose quoted values may hold anything, line breaks included.

    A line break within a value keeps Spark from splitting a file, so each file is
    read by one task: deliver large tables in many files.  A line that doesn't fit
    ``schema`` is an error.
    """
    reader = spark.read.schema(schema).options(**EXACT_TEXT, multiLine=True, nullValue=_NO_VALUE, emptyValue="", mode="FAILFAST")
    return reader.csv(path, sep=sep, header=header)


def literal_table(spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str) -> DataFrame:
    """A small table of literal rows, such as request rows typed in by hand."""
    return spark.createDataFrame(list(rows), schema)
