"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; each is the majority vote of the hashes of the
text's word shingles.  Fingerprints that differ in at most two bits are linked.
To find them without comparing all pairs, each fingerprint is cut into two
32-bit segments: of two linked fingerprints, either the upper segments differ in
at most one bit or the lower segments are equal.  So every distinct fingerprint
is stored in a table by each of its segments, looks up all values within one
bit of its upper segment and its own lower segment, and the matches' complete
distances are checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.sizes import text_batches
from quarry.session import cut_lineage

SEED = 42
MAX_BITS = 2
SHINGLE_WORDS = 3
#: Fingerprints that may share a segment before their links are sought by whole-fingerprint balls.
FULL_BUCKET = 1000
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """The text's SimHash as a signed 64-bit number; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.append(np.flatnonzero(np.frombuffer(line, np.uint8) == 32), len(line))
    starts = np.append(0, ends[:-1] + 1)
    last = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(starts) - last], ends[last:]
    votes = np.zeros(64, np.int64)
    for i in range(0, len(starts), _BLOCK):
        spans = zip(starts[i : i + _BLOCK].tolist(), ends[i : i + _BLOCK].tolist())
        hashes = b"".join([xxhash.xxh64_digest(line[a:b], seed) for a, b in spans])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return docs.select(F.col(id_column).alias("doc_id"), of(F.col(text_column)).alias("fingerprint"))


def _close(a: str, b: str) -> F.Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MAX_BITS


def _flips(first: int, count: int) -> F.Column:
    """Masks that change nothing or one of ``count`` bits from bit ``first``."""
    bits = F.transform(F.sequence(F.lit(first), F.lit(first + count - 1)), lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i))
    return F.concat(F.array(F.lit(0).cast("long")), bits)


def links(prints: DataFrame, full_bucket: int = FULL_BUCKET) -> DataFrame:
    """Pairs ``(a, b)`` that connect all distinct fingerprints at most two bits apart.

    A segment value shared by more than ``full_bucket`` fingerprints would give
    the square of their number in comparisons.  All fingerprints that look such
    a value up instead meet on whole fingerprints one bit away from both: at
    most 65 can share one, however large the group is.
    """
    upper = F.lit(-1 << 32).cast("long")
    lower = F.lit((1 << 32) - 1).cast("long")
    own = F.array(
        F.struct(F.lit(0).alias("segment"), F.col("fingerprint").bitwiseAND(upper).alias("value")),
        F.struct(F.lit(1).alias("segment"), F.col("fingerprint").bitwiseAND(lower).alias("value")),
    )
    near = F.transform(
        _flips(32, 32),
        lambda m: F.struct(F.lit(0).alias("segment"), F.col("fingerprint").bitwiseAND(upper).bitwiseXOR(m).alias("value")),
    )
    table = prints.select("fingerprint", F.explode(own).alias("key")).select("key.*", F.col("fingerprint").alias("b"))
    probes = prints.select("fingerprint", F.explode(F.concat(near, F.slice(own, 2, 1))).alias("key")).select(
        "key.*", F.col("fingerprint").alias("a")
    )
    full = cut_lineage(table.groupBy("segment", "value").count().where(F.col("count") > full_bucket).drop("count"), "full-buckets")
    found = (
        probes.join(table.join(full, ["segment", "value"], "left_anti"), ["segment", "value"])
        .where((F.col("a") < F.col("b")) & _close("a", "b"))
        .select("a", "b")
    )
    crowded = probes.join(full, ["segment", "value"], "left_semi").select("a").distinct()
    meeting = crowded.select("a", F.explode(_flips(0, 64)).alias("mask")).select("a", F.col("a").bitwiseXOR(F.col("mask")).alias("point"))
    hubs = meeting.groupBy("point").agg(F.sort_array(F.collect_set("a")).alias("members")).where(F.size("members") > 1)
    starred = hubs.select(F.col("members")[0].alias("a"), F.explode("members").alias("b")).where((F.col("a") < F.col("b")) & _close("a", "b"))
    return found.unionByName(starred)


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    full_bucket: int = FULL_BUCKET,
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document.

    ``component_id`` is the smallest id that can be reached over links of at
    most two differing bits.  Copies share a fingerprint and are never paired:
    only distinct fingerprints are compared.  Null and empty texts have
    fingerprint 0 and link like any other.
    """
    with text_batches(docs.sparkSession):
        rows = cut_lineage(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    prints = cut_lineage(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = components(links(prints.select("fingerprint"), full_bucket))
    labelled = prints.join(groups, prints["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    answer = cut_lineage(labelled.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return rows.join(answer, "fingerprint").select("doc_id", "fingerprint", "component_id")


def as_hex(fingerprint_column: str = "fingerprint") -> F.Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint_column)), 16, "0")
