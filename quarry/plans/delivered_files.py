"""Loading the files that ratings, movies and crime points are delivered in, and profiling them.

``ratings`` and ``movies`` are tab-delimited with a header line, ``crime_points``
is comma-delimited without one, its columns known by position.  Each is a folder of
text files (see :func:`quarry.sources.sinks.write_delimited`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.clustering_jobs import POINT_SCHEMA
from quarry.session import cut_lineage
from quarry.sources.schemas import TABLE_SCHEMAS
from quarry.sources.tables import read_exact

#: Name, declared columns, delimiter and whether there is a header line.
FILES = [
    ("ratings", TABLE_SCHEMAS["ratings"], "\t", True),
    ("movies", TABLE_SCHEMAS["movies"], "\t", True),
    ("crime_points", POINT_SCHEMA, ",", False),
]


def profile(df: DataFrame, name: str) -> DataFrame:
    """One row per column of ``df``: its type, and the table's rows, the column's nulls and distinct values."""
    counts = df.agg(
        F.count("*").alias("rows"),
        *[F.struct(F.count_if(F.col(c).isNull()), F.count_distinct(c)).alias(f"column_{i}") for i, c in enumerate(df.columns)],
    )
    columns = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("column_name"),
            F.lit(kind).alias("column_type"),
            F.col("rows").alias("row_count"),
            F.col(f"column_{i}.col1").alias("null_count"),
            F.col(f"column_{i}.col2").alias("distinct_count"),
        )
        for i, (c, kind) in enumerate(df.dtypes)
    ]
    return counts.select(F.lit(name).alias("file_name"), F.inline(F.array(*columns)))


def delivered_files_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three deliveries under ``folder`` into typed tables, store them and profile every column."""
    profiles = []
    for name, schema, sep, header in FILES:
        stored = cut_lineage(read_exact(spark, f"{folder}/{name}", schema, sep, header), name)
        profiles.append(profile(stored, name))
    return reduce(DataFrame.unionByName, profiles)
