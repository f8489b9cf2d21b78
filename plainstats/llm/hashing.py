"""Hashes of many substrings of one byte string at once, with NumPy."""

from __future__ import annotations

import numpy as np

#: Odd, so that it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: A 64-bit value per byte.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

_WHITESPACE = np.zeros(256, bool)
_WHITESPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order says nothing about their origin."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class SubstringHashes:
    """64-bit hashes of substrings: one pass over the bytes, then constant time each.

    The powers of the base are kept between documents and grow to the longest.
    """

    def __init__(self) -> None:
        self._powers = self._inverses = np.ones(1, np.uint64)
        self._sums = np.zeros(1, np.uint64)

    def read(self, data: np.ndarray) -> None:
        """Take ``data`` (bytes as uint8) as the string to hash substrings of."""
        self.read_values(_BYTE_VALUES[data])

    def read_values(self, values: np.ndarray) -> None:
        """Take a sequence of 64-bit values, such as hashes of words, in place of a string."""
        n = len(values)
        if len(self._powers) < n + 1:
            size = max(n + 1, 2 * len(self._powers))
            for name, base in (("_powers", _BASE), ("_inverses", _INVERSE)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors))
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * self._powers[:n], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:end]``."""
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def of_length(self, length: int) -> np.ndarray:
        """Hashes of every substring of ``length`` bytes, by start."""
        n = len(self._sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mixed((self._sums[length:] - self._sums[:n]) * self._inverses[:n])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    size, least = 1, values
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = width - size
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def char_places(text: str) -> np.ndarray:
    """The byte at which each character of ``text`` starts in UTF-8, and the length in bytes."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.append(0, np.cumsum(1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs without ASCII whitespace."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_WHITESPACE[data]
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
