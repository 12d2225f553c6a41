"""From raw documents to packed training sequences, in five stages.

A stage takes ``(spark, docs, root)`` and returns the documents it leaves, in
the columns of ``documents``; the last returns training sequences.  Between
stages the documents are written as Parquet and read again, so a lost executor
never costs more than the stage at hand.  Documents are told apart by
``doc_id`` and text: a row delivered twice is one document, and different texts
that share an id are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import exact_dedup, language_id, packing, simhash
from quarry.llm.jobs import mixed_documents, tokenizer_file
from quarry.llm.sizes import broadcast_if_small
from quarry.session import cut_lineage, work_dir
from quarry.sources.tables import read_table


def _kept_once(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judged(doc_id, digest, kept)`` keeps, one of each id and digest.

    ``judged`` has one row for each of ``docs``.  Of rows equal in both, the one with the
    longest text stays.  Further columns of ``docs`` may have any name.
    """
    marks = judged.groupBy(F.col("doc_id").alias("marked_id"), F.col("digest").alias("marked_digest")).agg(
        F.max("kept").alias("marked_kept"), F.count("*").alias("marked_rows")
    )
    marks = cut_lineage(marks.where("not marked_kept or marked_rows > 1"), "marked-documents")

    def same(marked: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(marked["marked_id"]) & (exact_dedup.digest(docs["text"]) == marked["marked_digest"])

    single = docs.join(broadcast_if_small(marks), same(marks), "left_anti")
    repeated = marks.where("marked_kept")
    if repeated.isEmpty():
        return single
    row = F.struct(F.char_length(docs["text"]).alias("length"), F.struct(*[docs[name] for name in docs.columns]).alias("doc"))
    again = docs.join(broadcast_if_small(repeated), same(repeated)).select("marked_id", "marked_digest", row.alias("row"))
    longest = again.groupBy("marked_id", "marked_digest").agg(F.max("row").alias("row"))
    return single.unionByName(longest.select("row.doc.*"))


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Set ``lang`` to the language of the text; documents without any letter go."""
    classify = language_id.classifier(language_id.learn(docs))
    found = docs.select(F.struct("*").alias("doc"), classify("text").alias("best"))
    kept = found.where(F.col("best.language") != language_id.UNDETERMINED)
    return kept.select(F.col("doc").withField("lang", F.col("best.language")).alias("doc")).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text, the longest original."""
    answers = exact_dedup.DigestIndex(spark, work_dir(spark, "digest-index")).add(docs)
    return _kept_once(docs, answers.select("doc_id", F.unhex("text_sha256").alias("digest"), "kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    keyed = docs.select(F.struct("doc_id", exact_dedup.digest(docs["text"]).alias("digest")).alias("key"), "text")
    groups = simhash.near_duplicates(keyed, "key")
    return _kept_once(docs, groups.select("doc_id.*", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Read each document as often as the target weights ask for; a document read twice is two rows."""
    mixed = mixed_documents(docs)
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sequences of 1,024 tokens with the documents in them."""
    sequences = packing.pack(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return sequences.select("sequence_id", F.col("pieces.doc_id").alias("doc_ids"), "ids", "pieces")


STAGES = [
    ("language identification", identify_languages),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
