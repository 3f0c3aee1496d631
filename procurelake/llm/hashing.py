"""Word hashes of many texts at once, with numpy.

Words are cut on the UTF-8 bytes, as every separator is an ASCII character. A word's
hash is a polynomial over random byte values, read off one running sum, so no Python
code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

BLANKS = b" \t\n\x0b\x0c\r"
_CHUNK = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; distinct inputs stay distinct."""
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(32))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A random number for each byte, the same for A-Z and a-z."""
    values = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
    values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=1)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up, down = (np.full(n, base, dtype=_U) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    for p in (up, down):
        p[0] = 1
        np.multiply.accumulate(p, out=p)
    return up, down


@dataclass(frozen=True)
class Words:
    """The words of some consecutive texts.

    Those of the i-th text are ``hashes[bounds[i]:bounds[i + 1]]``; ``first`` is the
    index of the group's first text. ``starts`` are places in ``raw``, the texts' bytes.
    """

    first: int
    hashes: np.ndarray
    prefixes: np.ndarray | None
    starts: np.ndarray
    bounds: np.ndarray
    raw: np.ndarray


def _hash_chunk(first: int, parts: list[bytes], separators: bytes, prefix: int) -> Words:
    raw = np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8)
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    edges = np.flatnonzero(np.diff(inside[raw], prepend=False))
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(max(2 * _CHUNK, 1 << (len(raw) - 1).bit_length()))
    total = np.zeros(len(raw) + 1, dtype=_U)
    np.cumsum(_byte_values()[raw] * up[: len(raw)], out=total[1:])
    until = lambda stops: mix((total[stops] - total[starts]) * down[starts])
    begins = np.cumsum([0] + [len(p) + 1 for p in parts])
    prefixes = until(np.minimum(starts + prefix, ends)) if prefix else None
    return Words(first, until(ends), prefixes, starts, np.searchsorted(starts, begins), raw)


def word_tables(texts: list[str | None], separators: bytes = BLANKS, prefix: int = 0) -> Iterator[Words]:
    """The words of all texts, some megabytes at a time.

    Words are runs of characters other than ``separators``, with A-Z lower-cased. NULL has
    none. ``prefix`` asks for hashes of so many first bytes of each word as well. Line feed
    must be a separator.
    """
    first, parts, size = 0, [], 0
    for i, text in enumerate(texts):
        parts.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(parts[-1]) + 1
        if size >= _CHUNK or i == len(texts) - 1:
            yield _hash_chunk(first, parts, separators, prefix)
            first, parts, size = i + 1, [], 0


def word_hashes(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``first, hashes, bounds`` of ``word_tables`` for words between blanks."""
    return ((w.first, w.hashes, w.bounds) for w in word_tables(texts))


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all ``width``-word runs; a shorter text is one run."""
    if not len(words):
        return words
    n = max(len(words) - width + 1, 1)
    runs = np.full(n, _U(1))
    for i in range(min(width, len(words))):
        runs = mix(runs * _U(3) + words[i : i + n])
    return np.unique(runs)
