"""Finding secrets with one deterministic automaton for all rules.

The rules' regular expressions compile into a single automaton over bytes by
subset construction and minimisation.  One pass over a text's bytes tells where a
match of each rule ends; from there an automaton for the reversed rule walks back
to the leftmost place where it can begin.  Matches of one rule don't overlap.
What a rule's match goes on with, such as the lines of a key, is read from there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    ``pattern`` is an ASCII regular expression of literals, classes, groups,
    ``|`` and quantifiers.  A match counts if its last group, or the whole match if
    there is none, has ``least`` characters or more; a shorter one still
    keeps its characters from other matches of the rule.  The secret goes on with
    what ``rest``, any regular expression of Python's, matches right after it.
    """

    kind: str
    pattern: str
    least: int = 1
    ignore_case: bool = False
    rest: str = ""


#: A line break, also one written as an escape in a string, and the next line's indent.
_BREAK = r"[\x20\t]*+(?:\r?\n|(?:\\r)?\\n)[\x20\t]*+"
#: A private key from its first line on: all up to its END line or, where that is missing, the
#: header and the lines of base64.  In a text without line breaks, only long runs are told from words.
KEY_LINES = (
    r"(?:(?:(?!-----BEGIN\x20)[\s\S])*?-----END\x20[A-Z\x20]*PRIVATE\x20KEY-----"
    rf"|(?:{_BREAK}[A-Za-z-]+:\x20[^\r\n\\]*+)*+"
    rf"(?:(?:{_BREAK}|\s)*+[A-Za-z0-9+/]{{40,}}+=*+|{_BREAK}[A-Za-z0-9+/]++=*+(?=[\x20\t\r]*+(?:\n|\\|[\"']|\Z)))*+)"
)

RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", rest=KEY_LINES),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 34),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
)

_ATOM = re.compile(r"\\x([0-9A-Fa-f]{2})|\\(.)|(.)", re.S)
_REPEAT = re.compile(r"([?*+])|\{(\d+)(,?)(\d*)\}")


class _Nfa:
    """States with byte sets on their edges; ``free`` edges take no byte."""

    def __init__(self) -> None:
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.free) - 1

    def rule(self, rule: Rule) -> tuple[int, int]:
        """Add a rule and return its first and last state."""
        self.text, self.at, self.ignore_case = rule.pattern, 0, rule.ignore_case
        first, last = self._choice()
        if self.at < len(self.text):
            raise ValueError(f"unbalanced group in {rule.pattern}")
        return first, last

    def _byte(self) -> int:
        found = _ATOM.match(self.text, self.at)
        self.at = found.end()
        return int(found[1], 16) if found[1] else ord(found[2] or found[3])

    def _set(self) -> frozenset[int]:
        """A character or a class."""
        if self.text[self.at] != "[":
            members = {self._byte()}
        else:
            self.at += 1
            members = set()
            while self.text[self.at] != "]":
                low = high = self._byte()
                if self.text[self.at] == "-" and self.text[self.at + 1] != "]":
                    self.at += 1
                    high = self._byte()
                members.update(range(low, high + 1))
            self.at += 1
        if self.ignore_case:
            members |= {ord(chr(c).swapcase()) for c in members if chr(c).isalpha()}
        return frozenset(members)

    def _choice(self) -> tuple[int, int]:
        first, last = self.state(), self.state()
        while True:
            begin, end = self._sequence()
            self.free[first].append(begin)
            self.free[end].append(last)
            if self.text[self.at : self.at + 1] != "|":
                return first, last
            self.at += 1

    def _sequence(self) -> tuple[int, int]:
        first = last = self.state()
        while self.at < len(self.text) and self.text[self.at] not in "|)":
            begin = self.at
            parts = [self._atom()]
            after = self.at
            repeat = _REPEAT.match(self.text, after)
            least, most = 1, 1
            if repeat:
                after = repeat.end()
                least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(repeat[1]) or (
                    int(repeat[2]),
                    int(repeat[4]) if repeat[4] else None if repeat[3] else int(repeat[2]),
                )
            while len(parts) < max(least, most or 1):  # each repetition has states of its own
                self.at = begin
                parts.append(self._atom())
            self.at = after
            ends = [last]
            for begin_state, end_state in parts:
                self.free[ends[-1]].append(begin_state)
                ends.append(end_state)
            if most is None:
                self.free[ends[-1]].append(parts[-1][0])
            last = self.state()
            for end in ends[least:]:
                self.free[end].append(last)
        return first, last

    def _atom(self) -> tuple[int, int]:
        if self.text[self.at] == "(":
            self.at += 1
            inner = self._choice()
            self.at += 1
            return inner
        first, last = self.state(), self.state()
        self.edges[first].append((self._set(), last))
        return first, last

    def reversed(self) -> _Nfa:
        other = _Nfa()
        for _ in self.free:
            other.state()
        for state, (edges, free) in enumerate(zip(self.edges, self.free)):
            for members, after in edges:
                other.edges[after].append((members, state))
            for after in free:
                other.free[after].append(state)
        return other

    def closed(self, states: set[int]) -> frozenset[int]:
        found, open_ = set(states), list(states)
        while open_:
            for after in self.free[open_.pop()]:
                if after not in found:
                    found.add(after)
                    open_.append(after)
        return frozenset(found)


def _compile(nfa: _Nfa, starts: set[int], ends: dict[int, int], anywhere: bool) -> np.ndarray:
    """A minimal automaton as an array: 256 next states by byte, then a mask of the rules that match.

    State 0 is the first.  With ``anywhere`` a match may begin at every byte.
    """
    edges = {(members, after) for row in nfa.edges for members, after in row}
    signature: dict[frozenset, list[int]] = {}
    sets = {members for members, _ in edges}
    for byte in range(256):  # bytes that no edge tells apart go through together
        signature.setdefault(frozenset(s for s in sets if byte in s), []).append(byte)
    first = nfa.closed(starts)
    number, queue, table = {first: 0}, [first], []
    for states in queue:
        row = np.zeros(257, np.int64)
        row[256] = sum({1 << ends[s] for s in states if s in ends})
        for members, members_bytes in signature.items():
            reached = {after for s in states for edge, after in nfa.edges[s] if edge in members}
            after = nfa.closed(reached | starts if anywhere else reached)
            if after not in number:
                number[after] = len(queue)
                queue.append(after)
            row[members_bytes] = number[after]
        table.append(row)
    table = np.stack(table)
    blocks = np.unique(table[:, 256], return_inverse=True)[1].reshape(-1)
    while True:  # states stay together as long as each byte leads them to the same blocks
        finer = np.unique(np.column_stack([blocks, blocks[table[:, :256]]]), axis=0, return_inverse=True)[1].reshape(-1)
        if finer.max() == blocks.max():
            break
        blocks = finer
    kept = np.unique(blocks, return_index=True)[1]
    order = np.argsort(kept)  # the first state's block comes first
    place = np.argsort(order)
    return np.column_stack([place[blocks[table[kept[order], :256]]], table[kept[order], 256]])


def _dead(table: np.ndarray) -> int:
    """The state that every byte leads back to and where nothing matches."""
    stuck = (table[:, :256] == np.arange(len(table))[:, None]).all(axis=1) & (table[:, 256] == 0)
    return int(np.flatnonzero(stuck)[0])


class SecretAutomaton:
    """All rules in one automaton, and each reversed in one of its own."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self.rules = tuple(rules)
        nfa = _Nfa()
        spans = [nfa.rule(rule) for rule in self.rules]
        self.forward = _compile(nfa, {first for first, _ in spans}, {last: i for i, (_, last) in enumerate(spans)}, True)
        back = nfa.reversed()
        self.backward = [_compile(back, {last}, {first: 0}, False) for first, last in spans]
        #: The state from which a reversed rule can't match any more.
        self.dead = [_dead(table) for table in self.backward]
        self.exact = [re.compile(rule.pattern.encode(), re.I if rule.ignore_case else 0) for rule in self.rules]
        self.rest = [re.compile(rule.rest.encode()) for rule in self.rules]

    def linked(self) -> list:
        """The combined automaton's first state as a list whose items are the next states' lists."""
        rows = [[] for _ in self.forward]
        for row, numbers in zip(rows, self.forward.tolist()):
            row += [rows[i] for i in numbers[:256]]
            row.append(numbers[256])
        return rows[0]

    def ends(self, text: bytes, row: list) -> list[tuple[int, int]]:
        """``(place, rules)`` where matches that can't be continued end, in one pass over the bytes."""
        live, found = 0, []
        for at, byte in enumerate(text):
            row = row[byte]
            if row[256] != live:
                if live & ~row[256]:
                    found.append((at, live & ~row[256]))
                live = row[256]
        return found + [(len(text), live)] if live else found

    def start(self, rule: int, text: bytes, end: int, floor: int) -> int | None:
        """The leftmost place from ``floor`` on where a match that ends at ``end`` can begin."""
        table, state, found = self.backward[rule], 0, None
        for at in range(end - 1, floor - 1, -1):
            state = int(table[state, text[at]])
            if table[state, 256]:
                found = at
            elif state == self.dead[rule]:
                break
        return found

    def spans(self, text: bytes, row: list) -> list[tuple[int, int, int]]:
        """``(start, end, rule)`` of all secrets, in code points, by start and then rule."""
        floors, found = [0] * len(self.rules), []
        for end, rules in self.ends(text, row):
            for rule in range(len(self.rules)):
                if rules >> rule & 1 and (start := self.start(rule, text, end, floors[rule])) is not None:
                    match = self.exact[rule].fullmatch(text, start, end)
                    floors[rule] = self.rest[rule].match(text, end).end()
                    if match and len(match[match.re.groups]) >= self.rules[rule].least:
                        found.append((start, floors[rule], rule))
        if not text.isascii():
            found = [(len(text[:a].decode()), len(text[:b].decode()), rule) for a, b, rule in found]
        return sorted(found, key=lambda span: (span[0], span[2]))


def scan(docs: DataFrame, rules: Sequence[Rule] = RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, secrets)``: of every document, an array of ``{kind, start, end}``.

    Places count code points from 0; ``end`` is the first after the secret.  They are
    in order of ``start``, then of the rules.  A null or empty text has none.
    """
    automaton = SecretAutomaton(rules)

    @F.pandas_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def find(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        first, kinds = automaton.linked(), [rule.kind for rule in automaton.rules]
        for texts in series:
            spans = [automaton.spans(text or b"", first) for text in texts]
            yield pd.Series([[{"kind": kinds[rule], "start": a, "end": b} for a, b, rule in row] for row in spans])

    return docs.select(F.col(id_column).alias("doc_id"), find(F.col(text_column).cast("binary")).alias("secrets"))
