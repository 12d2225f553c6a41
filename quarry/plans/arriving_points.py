"""Labelling crime points with the location clusters of past reports while they arrive.

The clusters are fitted once, on all reports, and stored before the topic is read.
Every message is then labelled by itself, so a point has its cluster as soon as
it is stored, and neither later messages nor a restart change it.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quarry.plans.clustering_jobs import crime_cluster_centers
from quarry.plans.stream_jobs import topic_source, topic_store
from quarry.sources.tables import table_files
from quarry.streaming import batches as S

# Jobs this module offers, by name.
JOBS = ["crime_stream_labels"]

LABEL_SCHEMA = "cluster int, center_lat double, center_lon double, distance double"


def with_nearest_center(points: DataFrame, centers: list[Row]) -> DataFrame:
    """Add the nearest of a few ``centers`` (cluster, center_lat, center_lon) and its distance to each point.

    A point without one of its coordinates stays, with nulls; so do all where there are no centers.
    """
    measured = [
        F.struct(
            F.hypot(F.col("lat") - F.lit(c["center_lat"]), F.col("lon") - F.lit(c["center_lon"])).alias("distance"),
            *[F.lit(c[name]).alias(name) for name in ("cluster", "center_lat", "center_lon")],
        )
        for c in centers
    ]
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    nearest = F.when(located, F.array_min(F.array(*measured))) if measured else F.lit(None).cast("struct<distance: double, cluster: int, center_lat: double, center_lon: double>")
    return points.withColumn("nearest", nearest).select(*points.columns, *[f"nearest.{name}" for name in ("cluster", "center_lat", "center_lon", "distance")])


def _stored_centers(spark: SparkSession, root: str, path: str) -> list[Row]:
    """The report clusters' centers, fitted and written to ``path`` unless an earlier run has done so."""
    try:
        return spark.read.parquet(path).collect()
    except AnalysisException:
        crime_cluster_centers(spark, root).coalesce(1).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path).collect()


def _labelled(centers: list[Row], messages: DataFrame) -> DataFrame:
    return with_nearest_center(S.decode(messages), centers)


def crime_stream_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every point of the topic with the nearest cluster of the crime reports, labelled as it is stored.

    Messages without a point are kept beside them with their raw value.  A later run
    labels only what is new, with the same centers; replaced reports start anew.
    """
    reports = hashlib.md5(repr(table_files(spark, root, "crime_reports")).encode()).hexdigest()[:12]
    store = topic_store(spark, root, f"labelled_points_{reports}")
    centers = _stored_centers(spark, root, f"{store.root}/centers")
    S.run_ingest(spark, *topic_source(spark, root), store, prepare=partial(_labelled, centers))
    stored = spark.read.schema(f"{S.MESSAGE_SCHEMA}, {LABEL_SCHEMA}").parquet(store.messages)
    return stored.where("accepted").select(*S.POINT_COLUMNS, "cluster", "center_lat", "center_lon", "distance")
