"""Token counts under a unigram model, without producing the tokens.

A text is cut at white space into pre-tokens.  Each is segmented into vocabulary
pieces so that their total cost is least.  Distinct pre-tokens go into a trie:
the least cost of a prefix is computed once, at its node, for all pre-tokens that
begin with it, and a pre-token's count is kept at the node where it ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Nodes and counts a task keeps before it starts a new trie.
MAX_NODES = 1_000_000
SPACE = " "


def piece_costs(model_path: str) -> dict[str, float]:
    """The cost of every piece of a vocabulary: minus the logarithm of its probability.

    The vocabulary lists pieces by frequency but without probabilities, so they
    are taken to fall with the rank, as word frequencies do.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    plain = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    plain.sort(key=lambda i: -model.get_score(i))
    total = math.log(sum(1 / rank for rank in range(1, len(plain) + 1)))
    return {model.id_to_piece(i).replace("▁", SPACE): math.log(rank) + total for rank, i in enumerate(plain, 1)}


class PrefixCounter(dict):
    """The number of tokens of each pre-token asked for so far.

    A segmentation's cost and length are one whole number, the cost in millionths
    above ``_COUNT_BITS`` bits of length, so of equally dear ones the shortest wins.
    """

    _COUNT_BITS = 40

    def __init__(self, costs: Mapping[str, float]):
        step = {piece: (round(cost * 1e6) << self._COUNT_BITS) + 1 for piece, cost in costs.items()}
        #: Every ending of a piece, with the piece's own cost if it is one, else 0.
        self.endings = {piece[i:]: 0 for piece in step for i in range(len(piece))} | step
        #: An unknown character becomes its UTF-8 bytes, each dearer than any piece.
        self.byte_step = max(step.values(), default=0) + (1_000_000 << self._COUNT_BITS)
        self.restart()

    def restart(self) -> None:
        self.clear()
        self.children: dict[tuple[int, str], int] = {}
        self.best = [0]  # by node

    def __missing__(self, word: str) -> int:
        if len(self.best) > MAX_NODES:
            self.restart()
        best, children, endings = self.best, self.children, self.endings
        path, node = [0], 0
        for end, char in enumerate(word, 1):
            child = children.get((node, char))
            if child is None:
                child = children[node, char] = len(best)
                least = best[node] + self.byte_step * len(char.encode("utf-8", "replace"))
                start = end - 1
                while start >= 0 and (step := endings.get(word[start:end])) is not None:
                    if step and best[path[start]] + step < least:
                        least = best[path[start]] + step
                    start -= 1
                best.append(least)
            path.append(child)
            node = child
        self[word] = count = best[node] & ((1 << self._COUNT_BITS) - 1)
        return count


def count_tokens(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` of every document; a null or empty text has none.

    ``model_path`` must be readable on every executor.
    """

    @F.pandas_udf("n_words long, n_tokens long")
    def count(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = PrefixCounter(piece_costs(model_path))
        for texts in series:
            words = [(text or "").split() for text in texts]
            yield pd.DataFrame(
                {"n_words": [len(w) for w in words], "n_tokens": [sum([counter[SPACE + x] for x in w]) for w in words]}
            )

    return docs.select(F.col(id_column).alias("doc_id"), count(F.col(text_column)).alias("counts")).select("doc_id", "counts.*")
