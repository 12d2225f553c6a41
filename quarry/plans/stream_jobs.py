"""Streaming jobs over the crime-point topic.

The clean crime points are published one message per row; the topic is
consumed from its earliest offsets, decoded (rejects quarantined), cut into
count batches of 1,000 records per topic partition and stored per
(partition, batch_no); then one seven-cluster K-means model is fitted per
stored batch, and records are looked up by batch and report number.

Each query is a function ``(spark, root)``; the topic read is the message
table ``<root>/crime_messages.parquet``, replayed through the file stream
source in Kafka's row shape.  Each job keeps its progress and its store under
``spark.checkpoint.dir``; started again, also in another session, it goes on
where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.clustering import cluster_centers, cluster_groups
from quarry.plans.clustering_jobs import CRIME_POINTS_EXPORT_SQL, clean_crime_points, crime_points_export
from quarry.plans.reuse import once
from quarry.session import cut_lineage, job_dir, work_dir
from quarry.sources.tables import read_table, table_path
from quarry.streaming import batches as S
from quarry.streaming.topic import publish, single_file_glob, to_messages

# Jobs this module offers, by name.
JOBS = [
    "stream_publish",
    "stream_ingest",
    "stream_count_batches",
    "stream_bounded",
    "stream_batch_sink",
    "scan_batches",
    "stream_to_clusters",
    "cluster_per_batch",
    "batch_cluster_centers",
    "cluster_lookup",
    "batch_centre_drift",
    "topic_quality_by_hour",
    "crime_points_refresh",
]


BATCH_SIZE = 1000
KEPT_BATCHES = 3
SCANNED_BATCHES = [1, 2, 3, 4]
K = 7
SEED = 1

def topic_source(spark: SparkSession, root: str) -> tuple[str, dict[str, str]]:
    """The (format, options) of the crime-point topic stored under ``root``, a file or a folder of files."""
    path = table_path(root, "crime_messages")
    first = spark.read.format("binaryFile").load(path).select("path").take(1)
    single = first and first[0]["path"].endswith("crime_messages.parquet")
    return "parquet", {"path": single_file_glob(path) if single else path}


def stream_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the clean crime points, one keyed message per row; return the messages sent.

    Messages are numbered densely from 0 by (dr_number, lat, lon), nulls
    first; the key is that number, the value the JSON-quoted CSV line.
    """
    order = [F.col(c).asc_nulls_first() for c in ("dr_number", "lat", "lon")]
    messages = to_messages(clean_crime_points(spark, root), ["dr_number", "lat", "lon"], order)
    path = f"{work_dir(spark, 'stream_publish')}/topic"
    publish(messages, "parquet", {"path": path}, topic="crime_points")
    sent = spark.read.parquet(path)
    return sent.select(
        F.col("offset").alias("seq"), F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


def topic_store(spark: SparkSession, root: str, name: str) -> S.BatchStore:
    """The store in which job ``name`` keeps its progress over the topic, in this session and later ones.

    A topic that is a folder grows by new files.  One that is a single file can
    only be replaced, and then is another topic.
    """
    path = table_path(root, "crime_messages")
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime").take(2)
    single = len(files) == 1 and files[0]["path"].endswith("crime_messages.parquet")
    return S.BatchStore(job_dir(spark, name, path, repr(tuple(files[0])) if single else "folder"))


def _ingested(spark: SparkSession, root: str) -> S.BatchStore:
    store = topic_store(spark, root, "timed_messages")
    S.run_ingest(spark, *topic_source(spark, root), store)
    return store


def _batched(spark: SparkSession, root: str, max_batches: int | None) -> S.BatchStore:
    store = topic_store(spark, root, "counted_batches" if max_batches is None else f"counted_batches_{max_batches}")
    partitions = None
    if max_batches is not None:
        # One narrow column tells when every partition has its batches, which saves reading and decoding the rest.
        partitions = [r["partition"] for r in read_table(spark, root, "crime_messages").select("partition").distinct().collect()]
    S.run_batching(spark, *topic_source(spark, root), store, BATCH_SIZE, max_batches, partitions)
    return store


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every decodable message of the topic as a typed point, read back from the record store."""
    return S.read_records(spark, _ingested(spark, root))


def stream_count_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every record with its count batch: per partition, 1,000 records per batch in offset order."""
    return S.read_batches(spark, _batched(spark, root, None))


def stream_batch_sink(spark: SparkSession, root: str) -> DataFrame:
    """The batch store's content after the stream is drained, one folder per (partition, batch_no)."""
    return S.read_batches(spark, _batched(spark, root, None))


def scan_batches(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows of batches 1 to 4 from every partition; batches that do not exist are skipped."""
    return S.read_batches(spark, _batched(spark, root, None), SCANNED_BATCHES)


def stream_bounded(spark: SparkSession, root: str) -> DataFrame:
    """Only the first three count batches of each partition, as a bounded consumer keeps them."""
    return S.read_batches(spark, _batched(spark, root, KEPT_BATCHES))


def _clustered(batch_rows: DataFrame) -> DataFrame:
    points = batch_rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    labelled = cluster_groups(points, ["partition", "batch_no"], ["lat", "lon"], K, seed=SEED, order_cols=["offset"])
    return labelled.select("partition", "batch_no", "offset", "dr_number", "lat", "lon", "cluster")


def stream_to_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The streaming job: store three 1,000-record batches per partition, then one model per batch.

    Fitting starts only after the bounded stream has drained into the store.
    """
    def build():
        return cut_lineage(_clustered(S.read_batches(spark, _batched(spark, root, KEPT_BATCHES))), "stream_clusters")

    return once(spark, root, ["crime_messages"], "stream_clusters", build)


def cluster_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """One seven-cluster model per count batch over the whole stream, short last batches included.

    Full batches never change, so each is clustered once and its labels are kept.
    """
    return S.once_per_batch(spark, _batched(spark, root, None), "clusters", _clustered, BATCH_SIZE)


def batch_cluster_centers(spark: SparkSession, root: str) -> DataFrame:
    """Centre and size of every cluster of every stored batch's model."""
    return cluster_centers(stream_to_clusters(spark, root), ["lat", "lon"], ["center_lat", "center_lon"], by=["partition", "batch_no"])


def cluster_lookup(spark: SparkSession, root: str) -> DataFrame:
    """For each lookup, the clustered records of its batch with its report number."""
    lookups = read_table(spark, root, "point_lookups")
    labels = stream_to_clusters(spark, root)
    return lookups.join(labels, ["batch_no", "dr_number"]).select(
        "lookup_id", "partition", "offset", "batch_no", "dr_number", "lat", "lon", "cluster"
    )


def batch_centre_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each batch model's centres lie from the nearest centre of the partition's previous batch."""
    names = ["center_lat", "center_lon"]
    keys = ["partition", "batch_no"]
    # Written first: both sides of the comparison must come from the same fits.
    centers = cut_lineage(cluster_centers(cluster_per_batch(spark, root), ["lat", "lon"], names, by=keys).drop("points"), "batch_centers")
    previous = centers.select(
        "partition",
        (F.col("batch_no") + 1).alias("batch_no"),
        F.col("cluster").alias("previous_cluster"),
        F.struct(*names).alias("previous"),
    )
    distance = F.hypot(F.col("center_lat") - F.col("previous.center_lat"), F.col("center_lon") - F.col("previous.center_lon"))
    return (
        centers.join(previous, keys, "left")
        .groupBy(*keys, "cluster", *names)
        .agg(F.min(F.struct(distance.alias("distance"), "previous_cluster")).alias("nearest"))
        .select(*keys, "cluster", *names, "nearest.previous_cluster", "nearest.distance")
    )


def topic_quality_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per partition and hour (UTC): all messages, the unusable ones, and points without a location.

    Counted over the stored messages, so a late one always reaches its own hour.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    lacking = F.col("accepted") & (F.col("lat").isNull() | F.col("lon").isNull())
    return S.read_messages(spark, _ingested(spark, root)).groupBy("partition", hour.alias("hour")).agg(
        F.count("*").alias("messages"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.count_if(lacking).alias("without_location"),
    )


def crime_points_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The exported crime points, brought up to date with the newest location the topic has for each report.

    Each run decodes only messages that came since the last, and starts from the
    present export.  The result follows from all stored messages, so neither
    their order of arrival nor repeats matter.
    """
    messages = S.read_messages(spark, _ingested(spark, root))
    located = messages.where("accepted and lat is not null and lon is not null")
    newest = F.max_by(F.struct("lat", "lon"), F.struct("timestamp", "partition", "offset"))
    moved = cut_lineage(located.groupBy("dr_number").agg(newest.alias("at")).select("dr_number", "at.*"), "newest_locations")
    unmoved = crime_points_export(spark, root).join(moved, "dr_number", "left_anti")
    return cut_lineage(unmoved.unionByName(moved), "refreshed_points")


# ---------------------------------------------------------------------------
# Oracles over a table crime_messages (and point_lookups) holding the topic.

_DECIMAL = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"
_LINE = f"^([+-]?[0-9]+),({_DECIMAL})?,({_DECIMAL})?$"

STREAM_INGEST_SQL = f"""
WITH texts AS (
  SELECT partition, "offset", decode(value) AS text FROM crime_messages
), strings AS (
  SELECT partition, "offset",
         regexp_replace(json_extract_string(text, '$'), '\\n$', '') AS line
  FROM texts
  WHERE json_valid(text) AND json_type(text) = 'VARCHAR'
)
SELECT CAST(partition AS INTEGER) AS partition, CAST("offset" AS BIGINT) AS "offset",
       TRY_CAST(regexp_extract(line, '{_LINE}', 1) AS BIGINT) AS dr_number,
       CAST(NULLIF(regexp_extract(line, '{_LINE}', 2), '') AS DOUBLE) AS lat,
       CAST(NULLIF(regexp_extract(line, '{_LINE}', 5), '') AS DOUBLE) AS lon
FROM strings
WHERE regexp_full_match(line, '{_LINE}')
  AND TRY_CAST(regexp_extract(line, '{_LINE}', 1) AS BIGINT) IS NOT NULL
"""

STREAM_COUNT_BATCHES_SQL = f"""
SELECT partition, "offset", dr_number, lat, lon,
       CAST((row_number() OVER (PARTITION BY partition ORDER BY "offset") - 1) // {BATCH_SIZE} + 1 AS INTEGER) AS batch_no
FROM ({STREAM_INGEST_SQL}) AS records
"""

STREAM_BATCH_SINK_SQL = STREAM_COUNT_BATCHES_SQL

STREAM_BOUNDED_SQL = f"SELECT * FROM ({STREAM_COUNT_BATCHES_SQL}) AS b WHERE batch_no <= {KEPT_BATCHES}"

SCAN_BATCHES_SQL = (
    f"SELECT * FROM ({STREAM_COUNT_BATCHES_SQL}) AS b WHERE batch_no IN ({', '.join(map(str, SCANNED_BATCHES))})"
)

TOPIC_QUALITY_BY_HOUR_SQL = f"""
SELECT CAST(m.partition AS INTEGER) AS partition, date_trunc('hour', m."timestamp") AS hour, COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE r."offset" IS NULL) AS rejected,
       COUNT(*) FILTER (WHERE r."offset" IS NOT NULL AND (r.lat IS NULL OR r.lon IS NULL)) AS without_location
FROM crime_messages m
LEFT JOIN (SELECT DISTINCT * FROM ({STREAM_INGEST_SQL}) AS records) AS r ON r.partition = m.partition AND r."offset" = m."offset"
GROUP BY 1, 2
"""

CRIME_POINTS_REFRESH_SQL = f"""
WITH located AS (
  SELECT r.dr_number, r.lat, r.lon, m."timestamp" AS received, r.partition, r."offset"
  FROM ({STREAM_INGEST_SQL}) AS r
  JOIN crime_messages m ON r.partition = m.partition AND r."offset" = m."offset"
  WHERE r.lat IS NOT NULL AND r.lon IS NOT NULL
), newest AS (
  SELECT dr_number, lat, lon FROM located
  QUALIFY row_number() OVER (PARTITION BY dr_number ORDER BY received DESC, partition DESC, "offset" DESC) = 1
)
SELECT * FROM ({CRIME_POINTS_EXPORT_SQL}) AS exported WHERE dr_number NOT IN (SELECT dr_number FROM newest)
UNION ALL
SELECT * FROM newest
"""
