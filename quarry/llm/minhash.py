"""Near-duplicate detection with one-permutation MinHash.

The hashes of a text's word shingles are dealt to 128 bins, and each bin keeps its
smallest: one hash function does the work of 128.  An empty bin borrows from a
bin that holds something, tried in a random order of its own ("optimal
densification"), so the share of bins in which two texts agree estimates their
Jaccard similarity, for short texts too.  Bins are joined to 32 bands of four.
Texts that agree in a band share a bucket: of pairs with a similarity of 0.8,
fewer than one in ten million never do.

Within a bucket, texts aren't compared pair by pair, but with a few centres.  Texts that
are linked need no further comparison, as only groups are asked for.  Buckets whose texts
are still in several groups go on to rounds with more and more centres, which by then only
few texts have to meet.  What is left at the end is compared with all texts outside its own
group, so that no link is lost.

Comparisons use the complete shingle sets.  Texts with equal sets are one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.sizes import broadcast_if_small, text_batches
from quarry.llm.words import WordHasher, distinct, encoded, joined, mixed, shingles, ship
from quarry.session import cut_lineage

SHINGLE_WORDS = 5
#: In hundredths.
MIN_SIMILARITY = 80
BINS, BAND = 128, 4
#: About how many texts of a bucket are centres in each round; a bucket with fewer is then done.
CENTERS = (2, 8, 32, 128)
#: Shingle hashes that are sent to every task: 32 MB.
SMALL_HASHES = 4_000_000
#: Texts of which more than this many of 128 one-bit bins differ are less than 0.8 alike: 13 are
#: expected to differ at 0.8, and more than 38 in one of a billion such pairs.
MAX_DIFFERENT = 38


def _orders() -> np.ndarray:
    """For each bin, the order in which it tries the bins, itself first."""
    draws = np.argsort(np.random.default_rng(0).random((BINS, BINS)), axis=1)
    own = np.arange(BINS)[:, None]
    return np.concatenate([own, draws[draws != own].reshape(BINS, BINS - 1)], axis=1)


def sketch(hashes: np.ndarray, orders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(bands, bits)`` of a set of hashes, which is sorted and not empty.

    ``bands`` has a number for each band; ``bits`` packs one bit of each bin.
    """
    firsts = np.searchsorted(hashes, np.arange(BINS, dtype=np.uint64) << np.uint64(57))
    filled = firsts < np.append(firsts[1:], len(hashes))
    lender = orders[np.arange(BINS), filled[orders].argmax(axis=1)]
    lowest = hashes[firsts[lender]]
    bands = joined([np.arange(BINS // BAND, dtype=np.uint64), *lowest.reshape(BAND, -1)])
    bits = mixed(lowest + np.arange(BINS, dtype=np.uint64)) & np.uint64(1)
    return bands, np.packbits(bits.astype(bool)).view(np.uint64)


def _sets(shingle_words: int):
    """A function from texts to their sorted shingle sets."""
    hasher = WordHasher()

    def of(text: str | None) -> np.ndarray:
        return distinct(shingles(hasher(encoded(text))[0], shingle_words))

    return of


def _digest(shingle_set: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingle_set.tobytes())


def _sketches(shingle_words: int) -> Column:
    @F.pandas_udf("size long, digest binary, bands array<long>, bits array<long>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        orders, shingle_set = _orders(), _sets(shingle_words)
        for texts in batches:
            rows = []
            for text in texts:
                found = shingle_set(text)
                bands, bits = sketch(found, orders) if len(found) else (found, found)
                rows.append((len(found), _digest(found), bands.view(np.int64), bits.view(np.int64)))
            yield pd.DataFrame(rows, columns=["size", "digest", "bands", "bits"])

    return of.asNondeterministic()


def _shingle_sets(shingle_words: int) -> Column:
    @F.pandas_udf("digest binary, hashes array<long>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shingle_set = _sets(shingle_words)
        for texts in batches:
            found = [shingle_set(text) for text in texts]
            yield pd.DataFrame({"digest": [_digest(x) for x in found], "hashes": [x.view(np.int64) for x in found]})

    return of.asNondeterministic()


def _alike(pairs: DataFrame, sets: DataFrame, min_similarity: int) -> DataFrame:
    """``(a, b)``: the ``pairs(one, text)`` whose complete sets are at least ``min_similarity`` hundredths alike."""
    # Few texts are compared with many, so theirs are the sets that every task gets, and no pair carries a set through a shuffle.
    few = cut_lineage(sets.join(pairs.select(F.col("one").alias("digest")).distinct(), "digest", "left_semi"), "centre-sets")
    hashes = few.agg(F.coalesce(F.sum(F.size("hashes")), F.lit(0))).first()[0]
    few = few.select(F.col("digest").alias("one"), F.col("hashes").alias("set_one"))
    common = F.size(F.array_intersect("set_one", "set_text"))
    either = F.size("set_one") + F.size("set_text") - common
    return (
        pairs.join(sets.select(F.col("digest").alias("text"), F.col("hashes").alias("set_text")), "text")
        .join(F.broadcast(few) if hashes <= SMALL_HASHES else few, "one")
        .where(100 * common >= min_similarity * either)
        .select(F.least("one", "text").alias("a"), F.greatest("one", "text").alias("b"))
    )


def _could_match(a: str, b: str, min_similarity: int) -> Column:
    """Whether two texts of a bucket can be alike, by their sizes and one-bit bins."""
    sizes = 100 * F.least(f"{a}.size", f"{b}.size") >= min_similarity * F.greatest(f"{a}.size", f"{b}.size")
    different = sum(F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(BINS // 64))
    return sizes & (different <= MAX_DIFFERENT) if min_similarity >= MIN_SIMILARITY else sizes


def _groups(members: DataFrame, sets: DataFrame, min_similarity: int) -> DataFrame:
    """``(node, component)`` of all texts linked with any other.

    ``members(key, text)`` says which texts are in which buckets.
    """
    links = groups = None
    done = 1
    # Drawn alike in all buckets, so that these agree on their centres.
    luck = F.shiftrightunsigned(F.xxhash64("text.digest"), 11) / F.lit(float(1 << 53))
    for centers in (*CENTERS, None):
        if groups is None:
            placed = members.withColumn("group", F.col("text.digest"))
        else:
            placed = members.join(broadcast_if_small(groups), F.col("text.digest") == F.col("node"), "left")
            placed = placed.select("key", "text", F.coalesce("component", "text.digest").alias("group"))
        buckets = placed.groupBy("key").agg(F.count("*").alias("texts"), F.min("group").alias("low"), F.max("group").alias("high"))
        unsettled = cut_lineage(buckets.where((F.col("low") != F.col("high")) & (F.col("texts") > done)).select("key", "texts"), "open-buckets")
        if unsettled.isEmpty():
            break
        placed = cut_lineage(placed.join(broadcast_if_small(unsettled), "key"), "open-members")
        if centers is not None:
            one, other = placed.where(luck * F.col("texts") < centers), placed
            done = centers
        else:
            # Most texts of a bucket are in one group by now: only those outside it look for further links.
            counts = placed.groupBy("key", "group").count()
            main = cut_lineage(counts.groupBy("key").agg(F.max_by("group", F.struct("count", "group")).alias("main")), "main-groups")
            other = placed.join(main, "key").withColumn("settled", F.col("group") == F.col("main"))
            one = other.where("not settled")
        one = one.select("key", F.col("text").alias("one"), F.col("group").alias("one_group"))
        met = one.join(other, "key").where((F.col("group") != F.col("one_group")) & _could_match("one", "text", min_similarity))
        if centers is None:
            met = met.where("settled or one.digest < text.digest")  # of two such texts, one asks the other
        ends = (F.col("one.digest").alias("one"), F.col("text.digest").alias("text"))
        found = _alike(cut_lineage(met.select(*ends).distinct(), "candidate-pairs"), sets, min_similarity)
        links = found if links is None else links.unionByName(found)
        links = cut_lineage(links, "near-copies")
        groups = cut_lineage(components(links), "near-copy-groups")
    return members.select(F.col("text.digest").alias("node"), F.col("text.digest").alias("component")).limit(0) if groups is None else groups


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: int = MIN_SIMILARITY,
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every document.

    Words stand between ASCII white space, with A-Z in lower case.  Documents are
    linked if their sets of ``shingle_words`` words in a row have at least
    ``min_similarity`` hundredths in common; a text of fewer words is one shingle.
    ``component_id`` is the smallest id that links lead to.  Null texts and those
    without words have no shingles and are linked with nothing.  Rows that repeat an
    id are answered one by one.
    """
    ship(__name__)
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    with text_batches(spark):
        rows = cut_lineage(texts.select("doc_id", _sketches(shingle_words)("text").alias("found")).select("doc_id", "found.*"), "sketches")
    unlike = cut_lineage(
        rows.where("size > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.first("size").alias("size"), F.first("bands").alias("bands"), F.first("bits").alias("bits")),
        "distinct-sets",
    )
    keyed = unlike.select(F.explode("bands").alias("key"), F.struct("digest", "size", "bits").alias("text"))
    shared = keyed.groupBy("key").agg(F.min("text.digest").alias("low"), F.max("text.digest").alias("high")).where("low <> high")
    shared = cut_lineage(shared.select("key"), "shared-buckets")
    members = cut_lineage(keyed.join(broadcast_if_small(shared), "key", "left_semi"), "bucket-members")
    # Few texts share a bucket, so only those are read again for their complete sets.
    wanted = members.select("text.digest").distinct().join(unlike.select("digest", "first_id"), "digest")
    wanted = cut_lineage(wanted.select(F.col("first_id").alias("wanted_id"), F.col("digest").alias("wanted_digest")), "bucket-texts")
    readers = texts.join(broadcast_if_small(wanted.select("wanted_id").distinct()), F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi")
    with text_batches(spark):
        sets = cut_lineage(readers.select(_shingle_sets(shingle_words)("text").alias("found")).select("found.*"), "shingle-sets")
    # An id that stands on several texts brings them all.
    sets = sets.join(broadcast_if_small(wanted), F.col("digest") == F.col("wanted_digest"), "left_semi").groupBy("digest").agg(F.first("hashes").alias("hashes"))
    groups = _groups(members, cut_lineage(sets, "compared-sets"), min_similarity)
    labelled = unlike.join(groups, F.col("digest") == F.col("node"), "left").select("digest", "first_id", F.coalesce("component", "digest").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    answers = cut_lineage(labelled.join(smallest, "component").select("digest", "component_id"), "set-groups")
    return rows.join(answers, "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
