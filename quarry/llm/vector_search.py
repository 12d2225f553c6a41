"""Approximate nearest neighbours by a forest of sorted hash strings.

In every tree a vector has a long string of bits, each telling on which side of
a random plane it lies; the strings are kept in a sorted array.  A query first
goes down each tree to the strings that share its longest prefix.  Then it climbs
all trees together, one bit at a time, and so meets more and more vectors, until
it has enough to choose from.  Vectors are dealt to shards by their id, each with
a forest of its own; every query searches every shard, and the best of all answers
are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

TREES = 32
BITS = 16
#: A query climbs until it has met this many entries of all trees per vector of the shard,
#: without its own and those of its copies, which stand beside it in every tree.
#: Texts and images have close neighbours and need far less; this much also finds the
#: neighbours of vectors that are hardly closer to each other than to all the rest.
ENTRIES = 1.25
SHARD_ROWS = 8192
QUERY_ROWS = 512
SEED = 3


def usable(column: str) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def _strings(vectors: np.ndarray, extra: np.ndarray) -> np.ndarray:
    """The bit strings of vectors, one column a tree, as numbers.

    ``extra`` is one more component, which gives all stored vectors one length;
    the nearest by angle is then the one with the largest inner product.
    """
    planes = np.random.default_rng([SEED, vectors.shape[1]]).standard_normal((vectors.shape[1] + 1, TREES * BITS))
    sides = vectors @ planes[:-1] + extra[:, None] * planes[-1] > 0
    return sides.reshape(len(vectors), TREES, BITS) @ (1 << np.arange(BITS - 1, -1, -1))


def _forest(rows: pd.DataFrame) -> pd.DataFrame:
    """One shard's vectors with a sorted array of strings for each tree."""
    rows = rows.sort_values("vec_id")
    vectors = np.stack(rows["vector"].to_list())
    length = (vectors**2).sum(axis=1)
    strings = _strings(vectors, np.sqrt(length.max() - length)).T
    order = np.argsort(strings, axis=1, kind="stable")
    return pd.DataFrame(
        {
            "size": [vectors.shape[1]],
            "shard": [rows["shard"].iloc[0]],
            "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
            "vectors": [vectors.tobytes()],
            "strings": [np.take_along_axis(strings, order, axis=1).astype(np.int32).tobytes()],
            "places": [order.astype(np.int32).tobytes()],
        }
    )


def build(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The index of all usable vectors, one row a shard of about ``shard_rows``."""
    rows = vectors.where(usable(vector_column)).select(
        F.col(id_column).alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"), F.size(vector_column).alias("size")
    )
    shards = max(1, -(-rows.count() // shard_rows))
    return cut_lineage(
        rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
        .groupBy("size", "shard")
        .applyInPandas(_forest, "size int, shard int, ids binary, vectors binary, strings binary, places binary"),
        "vector-index",
    )


def _ranges(strings: np.ndarray, wanted: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query and tree, the part of the sorted array it has met when it stops climbing.

    It has then met ``count`` vectors besides itself, or the whole shard.
    """
    low = np.zeros(wanted.shape, np.int64)
    high = np.zeros(wanted.shape, np.int64)
    climbing = np.arange(len(wanted))
    for dropped in range(BITS + 1):
        prefix = wanted[climbing] >> dropped << dropped
        for tree, array in enumerate(strings):
            low[climbing, tree] = np.searchsorted(array, prefix[:, tree], "left")
            high[climbing, tree] = np.searchsorted(array, prefix[:, tree] + (1 << dropped) - 1, "right")
        met = high - low
        if not dropped:
            copies = met.min(axis=1)
        few = met.sum(axis=1) - TREES * copies < ENTRIES * (strings.shape[1] - copies)
        # The entries of one tree are different vectors, one of them perhaps the query.
        climbing = climbing[(few | (met.max(axis=1) <= count))[climbing]]
        if not len(climbing):
            break
    return low, high


def _search(count: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, query_ids = np.frombuffer(row.ids, np.int64), np.frombuffer(row.query_ids, np.int64)
                vectors = np.frombuffer(row.vectors).reshape(len(ids), -1)
                queries = np.frombuffer(row.queries).reshape(len(query_ids), -1)
                strings = np.frombuffer(row.strings, np.int32).reshape(TREES, -1)
                places = np.frombuffer(row.places, np.int32).reshape(TREES, -1)
                low, high = _ranges(strings, _strings(queries, np.zeros(len(queries))), count)
                found = []
                for i, query in enumerate(queries):
                    met = np.zeros(len(ids), bool)
                    for tree in range(TREES):
                        met[places[tree, low[i, tree] : high[i, tree]]] = True
                    near = np.flatnonzero(met & (ids != query_ids[i]))
                    if len(near) > count:  # all that may belong to the best, whatever the order of summing
                        rough = vectors[near] @ query
                        last = np.partition(rough, -count)[-count]
                        near = near[rough >= last - 1e-9 * max(1.0, np.abs(rough).max())]
                    score = (vectors[near] * query).sum(axis=1)
                    best = np.lexsort((ids[near], -score))[:count]
                    found.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[near][best], "score": score[best]}))
                yield pd.concat(found)

    return run


def _query_block(rows: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(rows["vector"].to_list())
    return pd.DataFrame(
        {"query_size": [vectors.shape[1]], "query_ids": [rows["vec_id"].to_numpy(np.int64).tobytes()], "queries": [vectors.tobytes()]}
    )


def search(index: DataFrame, queries: DataFrame, count: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each usable query's ``count`` nearest vectors but itself.

    Nearness is the inner product; of equal ones the smaller id comes first.  Queries
    meet only vectors with as many components as they have.  Ids must be unique.
    """
    rows = queries.where(usable(vector_column)).select(
        F.col(id_column).alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"), F.size(vector_column).alias("size")
    )
    blocks = max(1, -(-rows.count() // QUERY_ROWS))
    blocked = cut_lineage(
        rows.groupBy("size", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).applyInPandas(
            _query_block, "query_size int, query_ids binary, queries binary"
        ),
        "query-blocks",
    )
    # A block of queries meets each shard once: both are single rows.
    shards = index.select("size", "shard").groupBy("size").agg(F.collect_list("shard").alias("shards"))
    pairs = blocked.join(shards, F.col("query_size") == F.col("size")).select(
        "query_ids", "queries", F.col("size").alias("query_size"), F.explode("shards").alias("query_shard")
    )
    met = pairs.join(index, (F.col("query_size") == F.col("size")) & (F.col("query_shard") == F.col("shard")))
    found = met.select("query_ids", "queries", "ids", "vectors", "strings", "places").mapInPandas(
        _search(count), "query_id long, vec_id long, score double"
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
