"""Finding licences by matching templates with optional and replaceable wording.

A template is plain text with three kinds of markup: ``<<beginOptional>>`` and
``<<endOptional>>`` around wording that may be missing, and ``<<var:N>>`` where up
to N words of any kind may stand, such as a copyright holder.  All other
wording is mandatory.  Case and punctuation don't count.  All templates compile
into one deterministic automaton over words, which is started at every word that
can begin a template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import license_texts

#: Everything but digits, letters and non-ASCII characters separates words; A-Z become lower case.
_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_MARKUP = re.compile(r"<<(beginOptional|endOptional|var:\d+)>>")

#: Short notices that name a licence.
NOTICES = {
    "mit": ["under the MIT License"],
    "apache-2": ["Apache License, Version 2"],
    "cc-by-nc": ["CC BY-NC"],
}

#: Whole licences, and longer notices that put a work under one.
TEMPLATES = {
    "mit": [license_texts.MIT, license_texts.MIT.replace("NONINFRINGEMENT", "NON-INFRINGEMENT")],
    "isc": [license_texts.ISC],
    "bsd": [license_texts.BSD, license_texts.BSD_4],
    "apache-2": [
        "Licensed under the Apache License, Version 2.0<<beginOptional>> (the \"License\"); you may not use "
        "<<var:3>> except in compliance with the License<<endOptional>>",
        license_texts.APACHE_2,
    ],
    "gpl-3": [
        "licensed under the <<beginOptional>>terms of the<<endOptional>> <<beginOptional>>GNU<<endOptional>> General "
        "Public License<<beginOptional>> as published by the Free Software Foundation<<endOptional>>"
        "<<beginOptional>>, either<<endOptional>> version 3",
        license_texts.GPL_3,
    ],
    "cc-by-nc": ["licensed under <<beginOptional>>a Creative Commons<<endOptional>> <<var:2>> BY-NC <<beginOptional>>4.0<<endOptional>>"],
    "all-rights-reserved": ["<<beginOptional>>Copyright <<var:8>><<endOptional>> All rights reserved"],
}


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORDS).split()


class TemplateAutomaton:
    """A deterministic automaton that accepts the word sequences of all templates.

    ``step[state]`` maps a word to the next state; the entry for ``None`` holds for
    every other word.  ``accepts[state]`` names the templates that can end there.
    """

    def __init__(self, templates: Mapping[str, list[str]]):
        self._by_word: list[dict[bytes | None, int]] = []
        self._free: list[set[int]] = []
        ends: dict[int, str] = {}
        start = self._state()
        for label, texts in templates.items():
            for text in texts:
                ends[self._add(text, start)] = label
        self._determinise(start, ends)
        if self.accepts[0]:
            raise ValueError("a template has no mandatory word")
        if None in self.step[0]:
            raise ValueError("a template begins with replaceable words")

    def _state(self) -> int:
        self._by_word.append({})
        self._free.append(set())
        return len(self._free) - 1

    def _add(self, text: str, start: int) -> int:
        """Add states for one template after ``start`` and return its last one."""
        state, optional = self._state(), []
        self._free[start].add(state)
        for i, part in enumerate(_MARKUP.split(text)):
            if i % 2 == 0:
                steps = words(part.encode())
            elif part == "beginOptional":
                optional.append(state)
                continue
            elif part == "endOptional":
                after = self._state()
                self._free[state].add(after)
                self._free[optional.pop()].add(after)
                state = after
                continue
            else:
                steps = [None] * int(part.partition(":")[2])
            skipped = []
            for word in steps:
                skipped += [state] if word is None else []
                self._by_word[state][word] = after = self._state()
                state = after
            for earlier in skipped:
                self._free[earlier].add(state)
        return state

    def _closed(self, states: set[int]) -> frozenset[int]:
        """``states`` and all that can be reached from them without a word."""
        found, open_ = set(states), list(states)
        while open_:
            new = self._free[open_.pop()] - found
            found |= new
            open_ += new
        return frozenset(found)

    def _determinise(self, start: int, ends: dict[int, str]) -> None:
        first = self._closed({start})
        number, queue = {first: 0}, [first]
        self.step: list[dict[bytes | None, int]] = []
        self.accepts: list[frozenset[str]] = []
        for states in queue:
            self.accepts.append(frozenset(ends[s] for s in states if s in ends))
            row = {}
            for word in {w for s in states for w in self._by_word[s]}:
                reached = {self._by_word[s][w] for s in states for w in (word, None) if w in self._by_word[s]}
                after = self._closed(reached)
                if after not in number:
                    number[after] = len(queue)
                    queue.append(after)
                row[word] = number[after]
            self.step.append(row)

    def matches(self, text: list[bytes]) -> list[tuple[str, int, int]]:
        """``(label, start, length)`` of the longest match of each label from every word."""
        begins, found = self.step[0], []
        for start in [i for i, word in enumerate(text) if word in begins]:
            state, at, longest = 0, start, {}
            while at < len(text):
                row = self.step[state]
                state = row.get(text[at], row.get(None, -1))
                if state < 0:
                    break
                at += 1
                for label in self.accepts[state]:
                    longest[label] = at - start
            found += [(label, start, length) for label, length in sorted(longest.items())]
        return found


MATCHES = "array<struct<label:string,start:bigint,length:bigint>>"


def scan(docs: DataFrame, templates: Mapping[str, list[str]], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_words, matches)`` of every document; a null text has no words.

    Matches may overlap; they stand in order of their first word, then label.
    """
    automaton = TemplateAutomaton(templates)

    @F.pandas_udf(f"n_words long, matches {MATCHES}")
    def find(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in series:
            split = [words(text) for text in texts]
            matches = [[dict(zip(("label", "start", "length"), m)) for m in automaton.matches(text)] for text in split]
            yield pd.DataFrame({"n_words": [len(text) for text in split], "matches": matches})

    found = docs.select(F.col(id_column).alias("doc_id"), find(F.col(text_column).cast("binary")).alias("found"))
    return found.select("doc_id", "found.*")
