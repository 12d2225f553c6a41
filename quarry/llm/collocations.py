"""Phrase mining: word sequences that are far more frequent than their parts suggest.

Phrases are counted by sorting suffixes: a pointer to a word stands for the words
that follow it, and pointers to equal words lie together once sorted.  A multikey
three-way quicksort splits pointers into those with a smaller, an equal and a
larger word than a pivot.  The size of an equal part is the count of the
phrase up to that word, and its pointers go on with their next word.  Parts too small to hold a
frequent phrase are left unsorted.

To see every occurrence of a phrase in one place, suffixes are first sent to tasks by
their two leading words.  Pairs of words are counted before that, since no frequent phrase
holds a rare pair: suffixes end before one, and few remain.  A block of text sends equal
suffixes once with their number.  Pairs that lead very many suffixes are dealt to several
tasks, whose counts are added.

Words travel as 64-bit hashes and get their letters back at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.sizes import SMALL_ROWS, text_batches
from quarry.llm.words import WordHasher, encoded, joined, ship
from quarry.session import cut_lineage

MIN_COUNT = 100
MAX_WORDS = 5
#: Where phrases end, whatever the words.
BREAKS = b".,;:!?\n\x0b\x0c\r"
UNKNOWN = "und"
#: Bytes of text counted together.
_BLOCK = 1 << 23
#: Suffixes sorted in one task.
_SUFFIXES = 2_000_000
#: Different suffixes that a pair may always lead in one task.
_LED = 1000


class Block:
    """A stretch of text of one language: its distinct words, and at each place which of them stands there."""

    def __init__(self, text: bytes, hasher: WordHasher):
        hashes, self.starts, self.ends = hasher(text)
        self.text = text
        self.words, self.first, self.at, self.counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        breaks = np.zeros(256, bool)
        breaks[list(BREAKS)] = True
        piece = np.cumsum(breaks[np.frombuffer(text, np.uint8)], dtype=np.int64)[self.starts]
        #: Whether the next word belongs to the same piece.
        self.goes_on = np.append(piece[1:] == piece[:-1], False) if len(piece) else np.zeros(0, bool)

    def pairs(self, frequent: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Places where two frequent words stand in a piece, and a number for each different pair."""
        known = np.ones(len(self.words), bool) if frequent is None else np.isin(self.words, frequent)
        known = known[self.at]
        places = np.flatnonzero(self.goes_on[:-1] & known[:-1] & known[1:])
        return places, self.at[places] * len(self.words) + self.at[places + 1]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Block]]:
    hasher = WordHasher(BREAKS + b" \t")
    for batch in batches:
        for language, texts in batch.groupby("language")["text"]:
            waiting, size = [], 0
            for text in texts:
                waiting.append(encoded(text))
                size += len(waiting[-1])
                if size >= _BLOCK:
                    yield language, Block(b"\n".join(waiting), hasher)
                    waiting, size = [], 0
            yield language, Block(b"\n".join(waiting), hasher)


def count_words(texts: DataFrame) -> DataFrame:
    """``(language, hash, word, count)`` of all words of ``texts(language, text)``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for language, block in _blocks(batches):
            spans = zip(block.starts[block.first].tolist(), block.ends[block.first].tolist())
            words = [block.text[a:b].lower().decode() for a, b in spans]
            yield pd.DataFrame({"language": language, "hash": block.words.view(np.int64), "word": words, "count": block.counts})

    counted = texts.mapInPandas(count, "language string, hash long, word string, count long")
    word = F.when(F.min("word") == F.max("word"), F.min("word")).otherwise(F.raise_error(F.lit("two words have the same hash")))
    return counted.groupBy("language", "hash").agg(word.alias("word"), F.sum("count").alias("count"))


def _by_language(rows: DataFrame, value: Column) -> dict[str, np.ndarray] | None:
    """The ``value`` of all rows by language, to be sent to every task; None if there are too many rows."""
    if rows.count() > SMALL_ROWS:
        return None
    found = rows.select("language", value.alias("value")).toPandas()
    return {language: values.to_numpy().view(np.uint64) for language, values in found.groupby("language")["value"]}


def _of(known: dict[str, np.ndarray] | None, language: str) -> np.ndarray | None:
    return None if known is None else known.get(language, np.zeros(0, np.uint64))


def count_pairs(texts: DataFrame, words: DataFrame, min_count: int) -> DataFrame:
    """``(language, w1, w2, count)`` of frequent pairs of words."""
    frequent = _by_language(words, F.col("hash"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for language, block in _blocks(batches):
            _, pairs = block.pairs(_of(frequent, language))
            pairs, counts = np.unique(pairs, return_counts=True)
            first, second = np.divmod(pairs, max(1, len(block.words)))
            hashes = block.words.view(np.int64)
            yield pd.DataFrame({"language": language, "w1": hashes[first], "w2": hashes[second], "count": counts})

    counted = texts.mapInPandas(count, "language string, w1 long, w2 long, count long")
    return counted.groupBy("language", "w1", "w2").agg(F.sum("count").alias("count")).where(F.col("count") >= min_count)


def _pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return joined([first.view(np.uint64), second.view(np.uint64)])


def suffixes(texts: DataFrame, words: DataFrame, pairs: DataFrame, max_words: int) -> DataFrame:
    """``(language, w1, ..., count)``: what follows each place, up to the first rare pair.

    Only places followed by three words or more; 0 stands after the last word.
    """
    frequent = _by_language(words, F.col("hash"))
    known = None
    if pairs.count() <= SMALL_ROWS:
        known = {x: _pair_hash(rows["w1"].to_numpy(), rows["w2"].to_numpy()) for x, rows in pairs.toPandas().groupby("language")}
    names = [f"w{i + 1}" for i in range(max_words)]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for language, block in _blocks(batches):
            places, numbers = block.pairs(_of(frequent, language))
            if known is not None:
                different, which = np.unique(numbers, return_inverse=True)
                first, second = np.divmod(different, max(1, len(block.words)))
                found = np.isin(_pair_hash(block.words[first], block.words[second]), _of(known, language))
                places = places[found[which]]
            goes_on = np.zeros(len(block.at) + max_words, bool)
            goes_on[places] = True
            places = places[goes_on[places + 1]]
            # Numbers of the words from 1, and of the suffixes so far: equal ones are equal.
            at = np.append(block.at + 1, np.zeros(max_words, np.int64))
            columns, same, reached = [at[places], at[places + 1]], at[places] * (len(block.words) + 1) + at[places + 1], goes_on[places]
            for i in range(2, max_words):
                reached = reached & goes_on[places + i - 1]
                columns.append(np.where(reached, at[places + i], 0))
                same = np.unique(same, return_inverse=True)[1] * (len(block.words) + 1) + columns[-1]
            _, first, counts = np.unique(same, return_index=True, return_counts=True)
            hashes = np.append(np.int64(0), block.words.view(np.int64))
            yield pd.DataFrame({"language": language} | {name: hashes[c[first]] for name, c in zip(names, columns)} | {"count": counts})

    return texts.mapInPandas(cut, f"language string, {', '.join(f'{x} long' for x in names)}, count long")


def frequent_prefixes(words: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """``(row, length, count)``: the first ``length`` words of ``row`` start rows with a total weight of ``count``.

    Every prefix with a total weight of at least ``least`` is given once.  A row of
    ``words`` ends at its first 0.
    """
    waiting = [(np.arange(len(words)), 0)]
    while waiting:
        rows, depth = waiting.pop()
        if weights[rows].sum() < least or not len(rows):
            continue
        column = words[rows, depth]
        drawn = np.sort(column[:: len(column) // 9 + 1])
        pivot = drawn[len(drawn) // 2]
        waiting += [(rows[column < pivot], depth), (rows[column > pivot], depth)]
        equal = rows[column == pivot]
        count = int(weights[equal].sum())
        if pivot and count >= least:
            yield int(equal[0]), depth + 1, count
            if depth + 1 < words.shape[1]:
                waiting.append((equal, depth + 1))


def count_phrases(tails: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """``(language, words, count)`` of frequent phrases of three words or more, from their suffixes."""
    spark = tails.sparkSession
    names = [f"w{i + 1}" for i in range(max_words)]
    total = tails.count()
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // _SUFFIXES))
    # Pairs that would fill a good part of a task alone; there can be only a few for each task.
    share = max(_LED, min(_SUFFIXES, total // tasks) // 4)
    hot = cut_lineage(tails.groupBy("language", "w1", "w2").agg(F.count("*").alias("led")).where(F.col("led") > share), "leading-pairs")
    parts = F.ceil(F.col("led") / share)
    dealt = F.when(F.col("led").isNull(), 0).otherwise(F.pmod(F.xxhash64(*names[2:]), parts)).alias("part")
    routed = tails.join(F.broadcast(hot), ["language", "w1", "w2"], "left").select(
        "language", *names, "count", dealt, F.col("led").isNotNull().alias("divided")
    )

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = list(batches)
        if not batches:
            return
        for (language, divided), rows in pd.concat(batches, ignore_index=True).groupby(["language", "divided"]):
            words, counts = rows[names].to_numpy(), rows["count"].to_numpy()
            # Of divided pairs, a phrase that is rare here may be frequent in all tasks together.
            found = [(words[row, :n], count) for row, n, count in frequent_prefixes(words, counts, 1 if divided else min_count) if n > 2]
            yield pd.DataFrame({"language": language, "words": pd.Series([x for x, _ in found], dtype="object"), "count": pd.Series([n for _, n in found], dtype="int64")})

    sorted_out = routed.repartition(tasks, "language", "w1", "w2", "part").mapInPandas(sort, "language string, words array<long>, count long")
    return sorted_out.groupBy("language", "words").agg(F.sum("count").alias("count")).where(F.col("count") >= min_count)


def _scores(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the counts ``l`` and ``r`` of a phrase's two parts at its weakest cut, its language's words ``n``, and ``score``."""
    size = F.size("words")
    cuts = phrases.select("language", "words", "count", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": F.slice("words", F.lit(1), F.col("cut")), "right": F.slice("words", F.col("cut") + 1, size)})
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("language", F.col("words").alias(part), F.col("count").alias(name)), ["language", part])
    exact = {name: F.col(name).cast("decimal(18,0)") for name in ("count", "n", "l", "r")}
    expected = (exact["l"] * exact["r"]).cast("decimal(38,0)")
    score = F.call_function("div", (exact["count"] * exact["n"]).cast("decimal(38,0)") * 1000, expected)
    scored = cuts.join(totals, "language").withColumn("score", score.cast("long"))
    weakest = F.min(F.struct("score", "cut", "l", "r", "n")).alias("weakest")
    return scored.groupBy("language", "words", "count").agg(weakest).select("language", "words", "count", "weakest.*")


def _within_longer(phrases: DataFrame, share: int) -> DataFrame:
    """The phrases that stand within a longer one in at least ``share`` hundredths of their occurrences."""
    size = F.size("words")
    parts = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.slice("words", i, n)),
        )
    )
    longer = phrases.where(size > 2).select("language", F.explode(parts).alias("words"), F.col("count").alias("longer"))
    most = longer.groupBy("language", "words").agg(F.max("longer").alias("longer"))
    return phrases.join(most, ["language", "words"]).where(F.col("longer") * 100 >= F.col("count") * share).select("language", "words")


def collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    share: int = 100,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """``(language, phrase, count, l, r, n, score)`` of all frequent phrases of two words or more.

    Words stand between spaces and tabs, with A-Z in lower case; phrases don't cross
    line ends or any of ``.,;:!?``.  ``count`` is the number of a phrase's occurrences in texts of its
    language, ``n`` that of all words there.  ``score`` is a thousand times the ratio of ``count`` to what
    its two parts, seen ``l`` and ``r`` times, would give by chance, at the cut where that is
    least.  Phrases that stand within a longer one in ``share`` hundredths of their occurrences are
    left out.  Documents without a language form one of their own, ``und``.  Null texts are empty.
    """
    ship(__name__)
    texts = docs.select(F.coalesce(language_column, F.lit(UNKNOWN)).alias("language"), F.col(text_column).alias("text")).where("text <> ''")
    with text_batches(docs.sparkSession):
        vocabulary = cut_lineage(count_words(texts), "word-counts")
        words = cut_lineage(vocabulary.where(F.col("count") >= min_count), "frequent-words")
        pairs = cut_lineage(count_pairs(texts, words, min_count), "frequent-pairs")
        tails = cut_lineage(suffixes(texts, words, pairs, max_words), "suffixes")
    longer = count_phrases(tails, min_count, max_words)
    phrases = cut_lineage(pairs.select("language", F.array("w1", "w2").alias("words"), "count").unionByName(longer), "frequent-phrases")
    counts = phrases.unionByName(words.select("language", F.array("hash").alias("words"), "count"))
    totals = vocabulary.groupBy("language").agg(F.sum("count").alias("n"))
    kept = phrases.join(_within_longer(phrases, share), ["language", "words"], "left_anti")
    scored = cut_lineage(_scores(kept, counts, totals), "scored-phrases")
    letters = scored.select("language", "words", F.posexplode("words").alias("place", "hash")).join(words.select("language", "hash", "word"), ["language", "hash"])
    spelt = letters.groupBy("language", "words").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelt"))
    return scored.join(spelt, ["language", "words"]).select(
        "language", F.array_join("spelt.word", " ").alias("phrase"), "count", "l", "r", "n", "score"
    )


def best(phrases: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` phrases of each language with the highest scores, with their ``rank`` from 1.

    Ties go to the more frequent phrase, then to the first in byte order.
    """
    order = [F.desc("score"), F.desc("count"), F.asc("phrase")]
    # First within parts of a language, so that no task sorts all phrases of one.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for keys in (["language", part], ["language"]):
        phrases = phrases.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= limit)
    return phrases
