"""Storing a point topic's messages, and cutting them into count batches per topic partition.

A streaming query decodes every message once and writes it: as a record if it
holds a point, else with its raw value, as quarantine.  Each micro-batch has a folder
of its own, which it replaces if it has to run again.  The query's checkpoint lets a
stopped job go on where it left off.

The records of a topic partition are numbered 0, 1, 2, ... in offset order, and
record ``n`` belongs to batch ``n // size + 1``.  Messages that came since the last
run are numbered together, on from the stored count of their partition.  So a run
reads and writes in proportion to what is new, and neither the size of micro-batches nor the
way offsets are dealt to files matters.  Numbers come from counts of offset
ranges, so no task holds a whole topic partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.messages import parse_point_line, point_line
from quarry.streaming.topic import subscribe

POINT_COLUMNS = ["partition", "offset", "dr_number", "lat", "lon"]
RECORD_SCHEMA = "partition int, offset bigint, dr_number bigint, lat double, lon double"
BATCH_SCHEMA = RECORD_SCHEMA + ", batch_no int"
MESSAGE_SCHEMA = RECORD_SCHEMA + ", timestamp timestamp, value binary, accepted boolean, micro_batch bigint"
#: How far a run got: the records of each partition, the last one's offset, and the last micro-batch.
PROGRESS_SCHEMA = "partition int, records bigint, last_offset bigint, run bigint"
BATCH_SIZE = 1000
#: Offsets numbered together in one task.
RANGE = 100_000


@dataclass
class BatchStore:
    """Where a job keeps a topic's messages, its batches and its progress."""

    root: str

    @property
    def messages(self) -> str:
        return f"{self.root}/messages"

    @property
    def batches(self) -> str:
        return f"{self.root}/batches"

    @property
    def progress(self) -> str:
        return f"{self.root}/progress"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def decode(messages: DataFrame) -> DataFrame:
    """Messages as (partition, offset, dr_number, lat, lon, timestamp, value, accepted).

    ``timestamp`` is the broker's; ``value`` is kept only of messages that do not hold a point.
    """
    lines = messages.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        "timestamp",
        "value",
        point_line(F.col("value")).alias("line"),
    )
    points = lines.select("partition", "offset", "timestamp", "value", parse_point_line(F.col("line")).alias("point"))
    accepted = F.col("point").isNotNull()
    value = F.when(~accepted, F.col("value")).alias("value")
    return points.select("partition", "offset", "point.*", "timestamp", value, accepted.alias("accepted"))


def _exists(spark: SparkSession, path: str, schema: str, *by: str) -> None:
    """Make an empty table in folders by the columns ``by`` if there is none at ``path``."""
    spark.createDataFrame([], schema).write.partitionBy(*by).mode("ignore").parquet(path)


def run_ingest(
    spark: SparkSession,
    fmt: str,
    options: Mapping[str, str],
    store: BatchStore,
    enough: Callable[[], bool] | None = None,
    prepare: Callable[[DataFrame], DataFrame] = decode,
) -> None:
    """Store everything available on the topic that isn't stored yet.

    ``enough`` is asked before each micro-batch; once it says so, this and all later
    micro-batches stay unread, for another run to go on with.  ``prepare`` makes the stored
    rows of the messages; it may add columns to those of :func:`decode`.
    """
    _exists(spark, store.messages, MESSAGE_SCHEMA, "micro_batch", "accepted")
    unread = []

    def keep(messages: DataFrame, number: int) -> None:
        if enough is not None and enough():
            unread.append(number)
            raise RuntimeError("enough messages are stored")  # the only way to leave a micro-batch to another run
        prepare(messages).write.partitionBy("accepted").mode("overwrite").parquet(f"{store.messages}/micro_batch={number}")

    query = (
        subscribe(spark, fmt, options)
        .writeStream.foreachBatch(keep)
        .option("checkpointLocation", store.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not unread:
            raise


def read_messages(spark: SparkSession, store: BatchStore) -> DataFrame:
    """All stored messages, in the columns of :func:`decode`, and the ``micro_batch`` that brought them."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(store.messages)


def read_records(spark: SparkSession, store: BatchStore) -> DataFrame:
    return read_messages(spark, store).where("accepted").select(*POINT_COLUMNS)


def read_quarantine(spark: SparkSession, store: BatchStore) -> DataFrame:
    return read_messages(spark, store).where("not accepted").select("partition", "offset", "value")


def count_batches(records: DataFrame, size: int = BATCH_SIZE, progress: DataFrame | None = None) -> DataFrame:
    """Add ``batch_no``: per partition, in offset order, ``size`` records a batch.

    ``progress(partition, records)`` says how many records came before these.
    """
    ranged = records.withColumn("range", F.floor(F.col("offset") / RANGE))
    earlier = Window.partitionBy("partition").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("partition", "range").agg(F.count("*").alias("found"))
    before = counts.select("partition", "range", F.coalesce(F.sum("found").over(earlier), F.lit(0)).alias("before"))
    if progress is not None:
        before = before.join(F.broadcast(progress.select("partition", "records")), "partition", "left").select(
            "partition", "range", (F.col("before") + F.coalesce("records", F.lit(0))).alias("before")
        )
    place = F.row_number().over(Window.partitionBy("partition", "range").orderBy("offset")) - 1
    numbered = ranged.join(before, ["partition", "range"]).withColumn("number", F.col("before") + place)
    return numbered.select(*POINT_COLUMNS, (F.floor(F.col("number") / size) + 1).cast("int").alias("batch_no"))


def last_progress(spark: SparkSession, path: str) -> tuple[int, DataFrame]:
    """The number of the last finished run, -1 before the first, and its progress: one row per topic partition."""
    _exists(spark, path, PROGRESS_SCHEMA, "run")
    runs = spark.read.schema(PROGRESS_SCHEMA).parquet(path)
    last = runs.agg(F.coalesce(F.max("run"), F.lit(-1))).first()[0]
    return last, runs.where(F.col("run") == last).drop("run")


def from_batch(first: Mapping[int, int]) -> Column:
    """Whether a batch has at least its partition's number in ``first``; any batch of other partitions has.

    A condition on the folders of the batch store, so that others are not read.  A
    topic has few partitions, whatever its size.
    """
    new = ~F.col("partition").isin(list(first)) if first else F.lit(True)
    return reduce(or_, ((F.col("partition") == p) & (F.col("batch_no") >= n) for p, n in first.items()), new)


def store_batches(spark: SparkSession, store: BatchStore, size: int = BATCH_SIZE, max_batches: int | None = None) -> None:
    """Write the batches of records that aren't in any yet, each batch to a folder of its own.

    Run again after a stop or after more messages came, it adds what is missing.  A
    message that arrives after later offsets of its partition were stored would
    shift their numbers, and is an error.
    """
    _exists(spark, store.batches, BATCH_SCHEMA, "partition", "batch_no")
    last, progress = last_progress(spark, store.progress)
    came = read_messages(spark, store).where(F.col("micro_batch") > last)
    newest = came.agg(F.max("micro_batch")).first()[0]
    if newest is None:
        return
    records = came.where("accepted").select(*POINT_COLUMNS)
    late = records.join(F.broadcast(progress), "partition").where(F.col("offset") < F.col("last_offset"))
    if not late.isEmpty():
        raise ValueError("messages arrived after later offsets of their partition had been cut into batches")
    numbered = count_batches(records, size, progress)
    if max_batches is not None:
        numbered = numbered.where(F.col("batch_no") <= max_batches)
    # A run that was ended while it wrote has left some of these rows.
    begun = {r["partition"]: r["records"] // size + 1 for r in progress.collect()}
    left = read_batches(spark, store).where(from_batch(begun)).select("partition", "offset")
    new = numbered.join(left, ["partition", "offset"], "left_anti")
    new.repartition("partition", "batch_no").write.partitionBy("partition", "batch_no").mode("append").parquet(store.batches)
    added = numbered.groupBy("partition").agg(F.count("*").alias("records"), F.max("offset").alias("last_offset"))
    total = progress.unionByName(added).groupBy("partition").agg(F.sum("records").alias("records"), F.max("last_offset").alias("last_offset"))
    total.coalesce(1).write.mode("overwrite").parquet(f"{store.progress}/run={newest}")


def holds_first(spark: SparkSession, store: BatchStore, records: int, partitions: Iterable[int]) -> bool:
    """Whether the store has the first ``records`` records of all ``partitions``.

    Known only where no offset from 0 up to the last of them is missing; a message still to come could else be
    one of them.
    """
    messages = read_messages(spark, store)
    first = count_batches(messages.where("accepted").select(*POINT_COLUMNS), records).where("batch_no = 1")
    reached = first.groupBy("partition").agg(F.count("*").alias("records"), F.max("offset").alias("until")).where(F.col("records") == records)
    below = messages.join(F.broadcast(reached), "partition").where(F.col("offset") <= F.col("until")).groupBy("partition", "until").count()
    whole = {r["partition"] for r in below.where(F.col("count") == F.col("until") + 1).collect()}
    return whole >= set(partitions)


def run_batching(
    spark: SparkSession,
    fmt: str,
    options: Mapping[str, str],
    store: BatchStore,
    size: int = BATCH_SIZE,
    max_batches: int | None = None,
    partitions: Iterable[int] | None = None,
) -> None:
    """Store what is available on the topic, and its batches; only the first ``max_batches`` if given.

    If the topic's ``partitions`` are given too, reading ends as soon as all of them have
    ``max_batches`` full batches.
    """
    enough = None
    if max_batches is not None and partitions is not None:
        known = set(partitions)
        enough = partial(holds_first, spark, store, size * max_batches, known)
    run_ingest(spark, fmt, options, store, enough)
    store_batches(spark, store, size, max_batches)


def read_batches(spark: SparkSession, store: BatchStore, batches: Sequence[int] | None = None) -> DataFrame:
    """Stored batch rows, optionally only the given batch numbers; missing batches are skipped."""
    df = spark.read.schema(BATCH_SCHEMA).parquet(store.batches)
    if batches is not None:
        df = df.where(F.col("batch_no").isin(list(batches)))
    return df.select(*POINT_COLUMNS, "batch_no")


def once_per_batch(spark: SparkSession, store: BatchStore, name: str, work: Callable[[DataFrame], DataFrame], size: int = BATCH_SIZE) -> DataFrame:
    """``work`` applied to all stored batches, to full ones only once ever.

    ``work`` treats every batch by itself.  What it gives for full batches is stored
    under ``name``; a later run applies it to batches that have become full since, and to
    those still short.
    """
    path = f"{store.root}/{name}"
    _, counted = last_progress(spark, store.progress)
    last, done = last_progress(spark, f"{path}-progress")
    full = {r["partition"]: r["records"] // size for r in counted.collect()}
    before = {r["partition"]: r["records"] // size for r in done.collect()}
    batches = read_batches(spark, store)
    short = from_batch({p: n + 1 for p, n in full.items()})
    if full != before:
        last += 1
        new = from_batch({p: n + 1 for p, n in before.items()}) & ~short
        work(batches.where(new)).write.mode("overwrite").parquet(f"{path}/run={last}")
        counted.coalesce(1).write.mode("overwrite").parquet(f"{path}-progress/run={last}")
    rest = work(batches.where(short))
    if last < 0:
        return rest
    stored = spark.read.option("basePath", path).parquet(*[f"{path}/run={run}" for run in range(last + 1)])
    return stored.select(*rest.columns).unionByName(rest)
