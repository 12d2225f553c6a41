"""Publishing tables to a topic and subscribing to one.

A message carries one record as a CSV line encoded as a JSON string
(``"100000004,40.6934,-74.4028\\n"``) and a key.  The transport is a
``(format, options)`` pair: ``"kafka"`` with its usual options against a
broker, or a file format such as ``"parquet"`` for a folder holding rows
in Kafka's own row shape (topic, partition, offset, key, value, timestamp,
timestamp_type), which is how topics are replayed and tested without a
broker.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.messages import encode_point_line
from quarry.operators.prepare import dense_sequence
from quarry.sources.schemas import TOPIC_MESSAGES


def single_file_glob(path: str) -> str:
    """A glob matching exactly the file ``path``.

    The file stream source watches folders or glob patterns, not single
    files; bracketing the last character turns the path into a pattern
    without widening what it matches.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def to_messages(points: DataFrame, fields: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One message per row: ``seq`` dense from 0 in ``order``, ``key`` its decimal text,
    ``value`` the JSON string of the CSV line of ``fields``.

    Numbering does not run through one task: see :func:`dense_sequence`.
    """
    numbered = dense_sequence(points, order, "seq")
    cols = [F.col(c) for c in fields]
    return numbered.select(
        F.col("seq"),
        F.col("seq").cast("string").alias("key"),
        encode_point_line(*cols).alias("value"),
    )


def publish(messages: DataFrame, fmt: str, options: Mapping[str, str], topic: str | None = None) -> None:
    """Send every message (``key``, ``value``, ``seq``) to a topic.

    With ``fmt="kafka"`` the broker assigns partitions and offsets.  With a
    file format the rows are written in Kafka's row shape to
    ``options["path"]`` as one partition whose offsets are the sequence
    numbers, ready to be read back by :func:`subscribe`.
    """
    if fmt == "kafka":
        writer = messages.select("key", "value").write.format("kafka").options(**options)
        if topic is not None:
            writer = writer.option("topic", topic)
        writer.save()
        return
    rows = messages.select(
        F.lit(topic or "topic").alias("topic"),
        F.lit(0).cast("int").alias("partition"),
        F.col("seq").cast("bigint").alias("offset"),
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).cast("int").alias("timestamp_type"),
    )
    opts = dict(options)
    path = opts.pop("path")
    rows.write.format(fmt).options(**opts).mode("errorifexists").save(path)


# Default rate limits: a micro-batch reads at most this many messages (Kafka,
# split across partitions) or files (file topics), so that progress is kept often.
MAX_OFFSETS_PER_TRIGGER = "2000000"
MAX_FILES_PER_TRIGGER = "64"


def subscribe(spark: SparkSession, fmt: str, options: Mapping[str, str]) -> DataFrame:
    """A streaming DataFrame of a topic's messages, from the earliest offset of every partition.

    For ``fmt="kafka"`` pass ``kafka.bootstrap.servers`` and ``subscribe``
    (``startingOffsets`` defaults to earliest).  For a file topic pass
    ``path`` (a folder, or a single file's glob).  Each micro-batch is
    rate-limited by default (``maxOffsetsPerTrigger`` / ``maxFilesPerTrigger``);
    pass either option to change it.
    """
    opts = dict(options)
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("maxOffsetsPerTrigger", MAX_OFFSETS_PER_TRIGGER)
        return reader.options(**opts).load()
    opts.setdefault("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
    path = opts.pop("path")
    return reader.schema(TOPIC_MESSAGES).options(**opts).load(path)
