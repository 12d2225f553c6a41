"""Input checks: raw row counts of the source tables, as every load step reports them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

# Jobs this module offers, by name.
JOBS = [
    "input_row_counts",
]


SOURCE_TABLES = ["road_events", "invoice_lines", "ratings", "movies", "crime_reports"]


def input_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row per source table: its name and its number of rows as stored.

    Every repeated row and every row with nulls counts.  A count of a
    Parquet scan reads only file footers.
    """
    counts = [
        read_table(spark, root, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in SOURCE_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


INPUT_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}" for name in SOURCE_TABLES
)
