"""The words of a text as 64-bit hashes, computed for all of them at once.

A word's hash is a polynomial in its bytes.  From running sums of the
polynomial's terms over a stretch of text, every word of the stretch gets its
hash by one subtraction, so no word is ever a Python object.
"""

from __future__ import annotations

import numpy as np

from quarry.session import ship_by_value

WHITE_SPACE = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15
#: Bytes hashed together; a longer word makes a stretch of its own.
_STRETCH = 1 << 18


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit numbers over their whole range, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


class WordHasher:
    """Hashes words, which are what stands between ``separators``.

    ``lower`` takes A-Z for a-z.  ``text`` passed to a call is UTF-8; starts and
    ends of words are offsets in its bytes.
    """

    def __init__(self, separators: bytes = WHITE_SPACE, lower: bool = True):
        self._value = mixed(np.arange(1, 257, dtype=np.uint64))
        if lower:
            self._value[65:91] = self._value[97:123]
        self._separates = np.zeros(256, bool)
        self._separates[list(separators)] = True
        self._powers = self._inverse = np.ones(1, np.uint64)

    def _reach(self, size: int) -> None:
        if len(self._powers) < size:
            self._powers, self._inverse = (
                np.multiply.accumulate(np.append(np.uint64(1), np.full(size, base, np.uint64)))
                for base in (_BASE, pow(_BASE, -1, 1 << 64))
            )

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(hashes, starts, ends)`` of the text's words."""
        data = np.frombuffer(text, np.uint8)
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = ~self._separates[data]
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
        hashes = np.empty(len(starts), np.uint64)
        done = 0
        while done < len(starts):
            first = starts[done]
            until = max(done + 1, int(np.searchsorted(ends, first + _STRETCH, "right")))
            size = int(ends[until - 1] - first)
            self._reach(size + 1)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(self._value[data[first : first + size]] * self._powers[:size], out=sums[1:])
            own = slice(done, until)
            hashes[own] = (sums[ends[own] - first] - sums[starts[own] - first]) * self._inverse[starts[own] - first]
            done = until
        return mixed(hashes), starts, ends


#: One odd factor for each place in a sequence.
_FACTORS = mixed(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def joined(parts: list[np.ndarray]) -> np.ndarray:
    """One hash of the hashes at the same place in all ``parts``; their order counts."""
    total = parts[0] * _FACTORS[0]
    for part, factor in zip(parts[1:], _FACTORS[1:], strict=False):
        total += part * factor
    return mixed(total)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, up to 64; of fewer words, one hash of the whole sequence."""
    size = min(size, len(words))
    return joined([words[i : len(words) - size + 1 + i] for i in range(size)]) if size else words


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different hashes in ascending order."""
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes


def ship(*modules: str) -> None:
    """Send these modules' functions and those of this one to Python workers by value."""
    for name in (__name__, "quarry.session", *modules):
        ship_by_value(name)
