"""Runs: stretches of text that repeat the same words over and over.

A run has a period ``q``: words ``q`` apart are identical over at least two
periods.  Every word of a run therefore occurs twice or more.  So a text is
first split at words that occur only once, the segments again at words that occur
only once within them, and so on until nothing changes.  Of ordinary text hardly
anything is left.  Each segment that survives is scanned for every period ("lag") it
has room for.  A run of period ``q`` covers two neighbouring multiples of ``q``, so
only words at multiples of the lag are compared, and matches are extended to both
sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import WordHasher, encoded, ship

MIN_WORDS = 12
#: Splits within splits after which a segment is scanned as it is, which finds the same runs.
_SPLITS = 64


def segments(words: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int]]:
    """``(start, end)`` of the parts of ``words`` that can hold runs."""
    found, waiting = [], [(0, len(words), 0)]
    while waiting:
        start, end, depth = waiting.pop()
        if end - start < min_words:
            continue
        _, which, counts = np.unique(words[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[which] < 2)
        if not len(rare) or depth == _SPLITS:
            found.append((start, end))
            continue
        borders = np.concatenate([[start - 1], rare + start, [end]])
        for i in np.flatnonzero(np.diff(borders) > min_words):
            waiting.append((int(borders[i]) + 1, int(borders[i + 1]), depth + 1))
    return sorted(found)


def _alike(words: np.ndarray, i: int, j: int) -> int:
    """How many words from ``i`` on equal those from ``j`` on; ``i`` < ``j``."""
    count, size = 0, 16
    while True:
        later = words[j + count : j + count + size]
        differ = np.flatnonzero(words[i + count : i + count + len(later)] != later)
        if len(differ):
            return count + int(differ[0])
        count += len(later)
        if len(later) < size:
            return count
        size *= 2


def _scan(words: np.ndarray, min_words: int) -> list[tuple[int, int, int]]:
    size, backwards = len(words), words[::-1]
    known: dict[int, tuple[list[int], list[int]]] = {}
    for lag in range(1, size // 2 + 1):
        places = np.flatnonzero(words[: size - lag : lag] == words[lag::lag]) * lag
        for period, (starts, ends) in known.items():
            if len(places) and lag % period == 0:  # within a run of a shorter period, its multiples are nothing new
                last = np.searchsorted(starts, places, "right") - 1
                places = places[(last < 0) | (np.array(ends)[last] <= places + lag)]
        until = -1
        for place in places.tolist():
            if place < until:
                continue
            start = place - _alike(backwards, size - place - lag, size - place)
            until = place + _alike(words, place, place + lag)
            if until + lag - start >= max(min_words, 2 * lag):
                starts, ends = known.setdefault(lag, ([], []))
                starts.append(start)
                ends.append(until + lag)
    return [(start, end - start, period) for period, (starts, ends) in known.items() for start, end in zip(starts, ends)]


def runs(words: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and period.

    A run is as long as its period holds, has at least ``min_words`` words and two
    periods, and its period is the smallest that it has.  Runs may overlap.
    """
    return sorted(
        ((start + a, length, period) for start, end in segments(words, min_words) for a, length, period in _scan(words[start:end], min_words)),
        key=lambda run: (run[0], run[2]),
    )


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` of every document.

    Words stand between ASCII white space and are compared exactly.  ``runs`` holds
    ``start``, ``length`` and ``period`` in words, from 0.  ``collapsed`` is the text's words with
    each run cut to its first period, joined by spaces.  Null and empty texts have
    no words and an empty ``collapsed``.  Rows that repeat an id are answered one by one.
    """
    ship(__name__)

    @F.pandas_udf("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher(lower=False)
        for texts in batches:
            rows = []
            for text in texts:
                data = encoded(text)
                words = data.split()
                spans = runs(hasher(data)[0], min_words)
                if spans:
                    keep = np.ones(len(words), bool)
                    for start, length, period in spans:
                        keep[start + period : start + length] = False
                    kept = [words[i] for i in np.flatnonzero(keep).tolist()]
                else:
                    kept = words
                spans = [{"start": a, "length": n, "period": q} for a, n, q in spans]
                rows.append((len(words), spans, b" ".join(kept).decode("utf-8")))
            yield pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    return docs.select(F.col(id_column).alias("doc_id"), found.asNondeterministic()(F.col(text_column)).alias("found")).select("doc_id", "found.*")
