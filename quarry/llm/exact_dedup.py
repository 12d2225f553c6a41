"""Exact deduplication against a persistent digest index.

The index is a Parquet table of text digests, bucketed and sorted by digest.
A new batch is reduced to one row per digest and compared with the index by a
sort-merge anti-join that shuffles only the batch; digests not seen before are
appended.  A corpus can so grow batch by batch without re-reading old texts.

Two texts are equal when they are identical after removing ASCII white space.
Of equal texts in a batch the longest original stays, then the smallest id.  A
null text counts as empty.  Rows equal in id and text are answered alike: if one is
kept, so are all, and whoever filters by the answers still has to reduce them to
one.  A null id is an id like any other.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import cut_lineage

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def digest(text) -> F.Column:
    """SHA-256 of ``text`` without ASCII white space, as 32 bytes."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary"), 256))


class DigestIndex:
    """The digests of all texts kept so far, stored under ``path``.

    ``buckets`` is fixed when the index is created and must be given again when
    it is reopened; by default it is the session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = "digest_index_" + hashlib.md5(f"{path} {buckets}".encode()).hexdigest()
        location = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        spark.catalog.refreshTable(self.name)
        self.spark = spark

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Add a batch; return one row per document of it.

        Columns: ``doc_id``, ``keep_id`` (the document whose text stays, perhaps
        of an earlier batch), ``group_size`` (documents of this batch with the
        text), ``kept``, ``text_sha256``.  Adding the same batch again changes
        neither the index nor the answer.
        """
        text = F.col(text_column)
        rows = cut_lineage(
            docs.select(
                F.col(id_column).alias("doc_id"),
                F.coalesce(F.char_length(text), F.lit(0)).alias("length"),
                digest(text).alias("digest"),
            ),
            "digests",
        )
        # Partial aggregation leaves a text that fills a third of the batch as one row per task.
        groups = rows.groupBy("digest").agg(
            F.min(F.struct(-F.col("length"), "doc_id")).getField("doc_id").alias("keep_id"),
            F.count("*").alias("group_size"),
        )
        fresh = groups.join(self.table().hint("merge"), "digest", "left_anti")
        fresh.select("digest", "keep_id").write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)
        # Written first, so that the join below has plain shuffles on both sides, which adaptive
        # execution can split when one text has very many copies.
        answers = cut_lineage(
            groups.drop("keep_id").join(self.table().hint("merge"), "digest"), "digest-groups"
        )
        return rows.join(answers, "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
