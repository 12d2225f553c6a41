"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  The vector of a letter
sequence is the product of its letters' vectors, each rotated by its place, so
that ``the`` and ``het`` have unrelated vectors.  A text's profile is the sum
of the vectors of all its sequences, and a language's prototype the sum of the
profiles of the texts known to be in it.  A text gets the language whose
prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.sizes import text_batches

DIMENSIONS = 1024
SEED = 7
UNDETERMINED = "und"
_TEXTS, _GRAMS = 512, 4096
_SPACE = 32


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@cache
def _letter(code: int) -> np.ndarray:
    return np.random.default_rng([SEED, code]).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct three-letter sequences, 21 bits a letter, and their counts.

    Letters are in lower case; whatever stands between words counts as one space.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    letter = _is_letter()[codes]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.concatenate(([_SPACE], np.where(letter, codes, _SPACE), [_SPACE]))
    codes = codes[np.append(True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE))]
    return np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)


def _vectors(keys: np.ndarray) -> np.ndarray:
    """The vectors of letter sequences, one row each."""
    product = np.ones((len(keys), DIMENSIONS), np.int8)
    for place in range(3):
        letters, index = np.unique(keys >> 21 * place & 0x1FFFFF, return_inverse=True)
        product *= np.stack([np.roll(_letter(int(c)), place) for c in letters])[index]
    return product.astype(np.float32)


def profiles(texts: list[str | None]) -> np.ndarray:
    """The profile of each text, one row each; all zero for a text without letters."""
    counted = [grams(t) for t in texts]
    rows = np.repeat(np.arange(len(texts)), [len(k) for k, _ in counted])
    keys, column = np.unique(np.concatenate([k for k, _ in counted]), return_inverse=True)
    counts = np.concatenate([c for _, c in counted])
    order = np.argsort(column, kind="stable")
    rows, column, counts = rows[order], column[order], counts[order]
    total = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(keys), _GRAMS):  # so that memory doesn't follow the number of sequences
        part = slice(*np.searchsorted(column, [start, start + _GRAMS]))
        block = np.zeros((len(texts), min(_GRAMS, len(keys) - start)), np.float32)
        block[rows[part], column[part] - start] = counts[part]
        total += block @ _vectors(keys[start : start + _GRAMS])
    return total


def learn(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> dict[str, np.ndarray]:
    """Prototypes of all languages in ``labelled``, from every row with a language.

    Only one vector a language reaches the driver, whatever the number of texts.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, texts in batch.groupby("language")["text"]:
                for i in range(0, len(texts), _TEXTS):
                    profile = profiles(list(texts[i : i + _TEXTS])).sum(axis=0, dtype=np.float64)
                    total[language] = total.get(language, 0) + profile
        if total:
            yield pd.DataFrame({"language": list(total), "profile": [np.rint(v).astype(np.int64) for v in total.values()]})

    summed = (
        labelled.select(F.col(language_column).alias("language"), F.col(text_column).alias("text"))
        .dropna()
        .mapInPandas(sums, "language string, profile array<long>")
        .select("language", F.posexplode("profile"))
        .groupBy("language", "pos")
        .agg(F.sum("col").alias("value"))
        .groupBy("language")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).getField("value").alias("profile"))
    )
    with text_batches(labelled.sparkSession):
        rows = summed.orderBy("language").collect()
    found = {row["language"]: np.array(row["profile"], np.float32) for row in rows}
    return {language: v / np.linalg.norm(v) for language, v in found.items() if v.any()}


def classifier(prototypes: dict[str, np.ndarray]):
    """A function of a text column that gives ``struct<language, score>``.

    ``score`` is the cosine with the best prototype, 0 if that is negative.  A
    null text or one without a letter is ``und`` with score 0, and so is every
    text if there are no prototypes.  Of equal cosines the language first in
    alphabetical order wins.
    """
    languages = sorted(prototypes)
    matrix = np.stack([prototypes[x] for x in languages], axis=1).astype(np.float64) if languages else None

    @F.pandas_udf("language string, score double")
    def best(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in series:
            names, scores = [], []
            for i in range(0, len(texts), _TEXTS):
                profile = profiles(list(texts[i : i + _TEXTS])).astype(np.float64)
                norm = np.linalg.norm(profile, axis=1)
                # Rounded, since a product's last digits depend on where in the batch a text stands.
                cosine = (profile @ matrix / np.maximum(norm, 1)[:, None]).round(9) if languages else np.zeros((len(norm), 1))
                names += [languages[k] if languages and n else UNDETERMINED for k, n in zip(cosine.argmax(axis=1), norm)]
                scores += np.clip(cosine.max(axis=1), 0, 1).tolist()
            yield pd.DataFrame({"language": names, "score": scores})

    return best.asNondeterministic()  # so that a filter on the answer doesn't compute it twice


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every document; see ``classifier``."""
    return docs.select(F.col(id_column).alias("doc_id"), classifier(prototypes)(F.col(text_column)).alias("best")).select(
        "doc_id", F.col("best.language").alias("lang_pred"), F.col("best.score").alias("score")
    )
