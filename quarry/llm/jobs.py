"""The corpus operators applied to the ``documents`` and ``embeddings`` tables.

Every job is a function ``(spark, root) -> DataFrame`` over whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    collocations,
    exact_dedup,
    language_id,
    license_scan,
    line_dedup,
    minhash,
    mixing,
    packing,
    periodic_runs,
    secret_scan,
    simhash,
    token_counts,
    vector_search,
)
from quarry.session import work_dir
from quarry.sources.tables import read_table

#: Weights of the training mix: languages other than English get half its share, and the two domains the same.
DOMAIN_WEIGHTS = {"web": 1.0, "curated": 1.0}
LANGUAGE_WEIGHTS = {"en": 2.0}


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays, from a new digest index."""
    index = exact_dedup.DigestIndex(spark, work_dir(spark, "digest-index"))
    return index.add(read_table(spark, root, "documents"))


EXACT_DUPLICATES_SQL = r"""
WITH d AS (
    SELECT doc_id, coalesce(length(text), 0) AS n,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, first(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256 ORDER BY n DESC, doc_id)
"""


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document stands in sequences of 1,024 tokens."""
    sequences = packing.pack(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return packing.pieces(sequences).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def domain() -> F.Column:
    """The domain of a source: sources numbered below 10 are web crawls, all others curated collections."""
    number = F.regexp_extract(F.coalesce("source", F.lit("")), r"(\d+)$", 1)
    return F.when(F.length(number) == 1, "web").otherwise("curated")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` mixed to the target weights of domains, languages and sources."""
    levels = [domain(), F.col("lang"), F.col("source")]
    return mixing.mix(docs, levels, [DOMAIN_WEIGHTS, LANGUAGE_WEIGHTS, {}])


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often the training mix reads each document."""
    path = F.col("path")
    return mixed_documents(read_table(spark, root, "documents")).select(
        "doc.doc_id", path["level_0"].alias("domain"), path["level_1"].alias("lang"), path["level_2"].alias("source"), "tokens", "copies"
    )


def held_out(id_column: str = "doc_id") -> F.Column:
    """A third of the documents, by their id, from which no language is learnt."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from the labels of two thirds of them."""
    docs = read_table(spark, root, "documents")
    prototypes = language_id.learn(docs.where(~held_out()))
    return language_id.identify(docs, prototypes).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"))
    return groups.select("doc_id", simhash.as_hex().alias("fingerprint"), "component_id")


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences every document names or contains, and where short notices of them stand."""
    templates = {f"notice {label}": texts for label, texts in license_scan.NOTICES.items()}
    templates |= {f"text {label}": texts for label, texts in license_scan.TEMPLATES.items()}
    found = license_scan.scan(read_table(spark, root, "documents"), templates)
    notices = F.filter("matches", lambda m: m["label"].startswith("notice "))

    def labels(matches) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: F.substring_index(m["label"], " ", -1)))), ",")

    places = F.transform(notices, lambda m: m["start"])
    longest = F.array_max(F.transform("matches", lambda m: m["length"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size(notices).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        labels(notices).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        # The share of the document that its longest licence wording makes up.
        F.coalesce(longest / F.col("n_words"), F.lit(0.0)).alias("score"),
    )


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and tokens in every document, by kind and place."""
    found = secret_scan.scan(read_table(spark, root, "documents"))
    first = ("assign", "access", "hex")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[count(kind) for kind in first],
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(*first))).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    vectors = read_table(spark, root, "embeddings")
    return vector_search.search(vector_search.build(vectors), vectors.where("vec_id % 20 = 0"))


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Words and tokens of every document."""
    return token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without lines that repeat an earlier one of the corpus."""
    docs = read_table(spark, root, "documents")
    return line_dedup.without_repeats(docs, line_dedup.repeated_lines(docs))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of texts that share most of their four-word shingles."""
    groups = minhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repetition(docs: DataFrame) -> DataFrame:
    """Where each document repeats the same words over and over, its longest run, and digests of runs and remaining text."""
    found = periodic_runs.find_runs(docs)
    # Longest first, then by start and period.
    ordered = F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    longest = F.get(ordered, F.lit(0))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[longest[name].alias(name) for name in ("start", "length", "period")],
        F.floor(1000 * longest["length"] / longest["period"]).alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def typical_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language that hold together most, seen 100 times or more."""
    found = collocations.best(collocations.collocations(read_table(spark, root, "documents")), 2000)
    return found.select(F.col("language").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", F.col("count").alias("a"), "l", "r", "n", "score")
