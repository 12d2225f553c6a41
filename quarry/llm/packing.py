"""Packing documents into token sequences of one fixed length.

The documents' tokens, each document ended by a separator, are treated as one
long string that is cut every ``length`` tokens, so only the very last sequence
is short.  No task ever sees that string.  A first pass tokenizes and numbers
tokens within each task; the running sum of the tasks' totals turns these
numbers into positions in the whole corpus.  A second pass cuts windows at fixed
positions.  Windows that end in another task are written as boundary records
and put together afterwards.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.sizes import text_batches
from quarry.session import cut_lineage

SEQUENCE_TOKENS = 1024
SEPARATOR = 0
#: How byte-level BPE vocabularies of this family split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

PIECES = "array<struct<doc_id:bigint,start:bigint,length:bigint,offset:bigint,doc_tokens:bigint>>"
_PIECES = pa.list_(pa.struct([(name, pa.int64()) for name in ("doc_id", "start", "length", "offset", "doc_tokens")]))


class Encoder(dict):
    """Byte-level BPE with a bounded memory of words already encoded.

    A single space before a word starts a new pre-token, so a text's ids are
    those of its words one after another.  Token ids are kept as little-endian
    unsigned 32-bit numbers.
    """

    def __init__(self, ranks_path: str, words: int = 300_000):
        with open(ranks_path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.bpe = tiktoken.Encoding(
            "corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
        )
        self.words = words

    def whole(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            return array("I", self.bpe.encode(text, allowed_special="all")).tobytes()
        return array("I", self.bpe.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise ValueError("white space beside a space belongs to the same pre-token")
        ids = self.whole(" " + word)
        if len(word) <= 64:
            if len(self) >= self.words:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            if rest and (not first or first[-1].isspace()):
                return self.whole(text)
            return self.whole(first) + b"".join([self[word] for word in rest])
        except ValueError:
            return self.whole(text)


def tokenize(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, task, start, ids)``: each document's tokens and their number before it in its task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, start = Encoder(ranks_path), TaskContext.get().partitionId(), 0
        end = array("I", [SEPARATOR]).tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                ids, starts = [], []
                for text in batch.column(1):
                    ids.append(encoder.encode(text.as_py() or "") + end)
                    starts.append(start)
                    start += len(ids[-1]) // 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([task] * len(ids), pa.int32()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "task", "start", "ids"],
                )

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(run, "doc_id long, task int, start long, ids binary")


def _windows(length: int):
    """A function that cuts a task's tokens, given with their corpus positions, into windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, filled, ids, pieces, out = -1, 0, [], [], []

        def close() -> None:
            if pieces:
                out.append((key, pieces[0][3], filled - pieces[0][3], b"".join(ids), pieces))

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * 5
            out.clear()
            names = [field.name for field in _PIECES.value_type]
            columns[4] = [[dict(zip(names, piece)) for piece in row] for row in columns[4]]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), _PIECES)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["sequence_id", "first", "tokens", "ids", "pieces"]
            )

        for batch in batches:
            for doc, begin, data in zip(*(batch.column(i) for i in range(3))):
                doc, begin, data, done = doc.as_py(), begin.as_py(), data.as_py(), 0
                total = len(data) // 4
                while done < total:
                    window, offset = divmod(begin + done, length)
                    if window != key or offset != filled:
                        close()
                        key, ids, pieces = window, [], []
                    take = min(length - offset, total - done)
                    ids.append(data[4 * done : 4 * (done + take)])
                    pieces.append((doc, done, take, offset, total))
                    filled, done = offset + take, done + take
                if len(out) >= 1000:
                    yield flush()
        close()
        yield flush()

    return run


def pack(
    docs: DataFrame,
    ranks_path: str,
    length: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sequences of ``length`` tokens: ``(sequence_id, ids, pieces)``.

    ``ids`` holds little-endian unsigned 32-bit token ids, the last sequence's
    fewer than ``length``.  ``pieces`` says which tokens of which document stand
    where.  A null or empty text is its separator alone; rows that repeat an id
    are packed one by one.  ``ranks_path`` must be readable on every executor.
    """
    with text_batches(docs.sparkSession):
        tokens = cut_lineage(tokenize(docs, ranks_path, id_column, text_column), "tokens")
    totals = tokens.groupBy("task").agg(F.max(F.col("start") + F.octet_length("ids") / 4).cast("long").alias("tokens"))
    # One row per task of the first pass.
    before = totals.select(
        "task",
        F.coalesce(F.sum("tokens").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
    )
    cut = (
        tokens.join(F.broadcast(before), "task")
        .select("doc_id", F.col("start") + F.col("before"), "ids")
        .mapInArrow(_windows(length), f"sequence_id long, first long, tokens long, ids binary, pieces {PIECES}")
    )
    with text_batches(docs.sparkSession):
        windows = cut_lineage(cut, "windows")
    whole = windows.where(F.col("tokens") == length).select("sequence_id", "ids", "pieces")
    parts = (
        windows.where(F.col("tokens") < length)
        .groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(F.struct("first", "ids", "pieces"))).alias("parts"))
    )
    joined = parts.select(
        "sequence_id",
        F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"),
        F.flatten(F.col("parts.pieces")).alias("pieces"),
    )
    return whole.unionByName(joined)


def pieces(sequences: DataFrame) -> DataFrame:
    """One row per document piece of packed ``sequences``, with its token ids."""
    return sequences.select("sequence_id", "ids", F.explode("pieces").alias("piece")).select(
        "piece.*",
        "sequence_id",
        F.substring("ids", F.col("piece.offset").cast("int") * 4 + 1, F.col("piece.length").cast("int") * 4).alias("ids"),
    )
