"""Vectorized 64-bit hashes of byte ranges, and texts cut into stretches for numpy."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

STRETCH_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = re.compile(rb"\s")


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finalizer: close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def scatter(number: int) -> np.uint64:
    """The number as an odd-multiple offset, to derive several hashes from one."""
    return np.uint64(_BASE * number % (1 << 64))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of the polynomial base and of its inverse, grown to the longest data met."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            size = 1 << n.bit_length()
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                setattr(cls, name, np.multiply.accumulate(table))


class RangeHasher:
    """Hashes any ranges of one byte array from a single polynomial prefix sum."""

    def __init__(self, data: np.ndarray) -> None:
        _Powers.reach(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _Powers.up[: len(data)], out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _Powers.down[starts])


@dataclass
class Stretch:
    """Pieces of texts, each ended by a line feed, as one byte array.

    Piece ``i`` belongs to text ``owners[i]``, begins ``before[i]`` bytes into
    it and fills ``data[bounds[i]:bounds[i + 1]]``.
    """

    owners: np.ndarray
    before: np.ndarray
    bounds: np.ndarray
    data: np.ndarray


def _pieces(texts: Iterable[str | None], table: bytes | None) -> Iterator[tuple[int, int, bytes]]:
    for number, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        data = data.translate(table) if table else data
        start = 0
        while start < len(data):
            cut = _SPACE.search(data, start + STRETCH_BYTES) if len(data) - start > STRETCH_BYTES else None
            end = cut.end() if cut else len(data)
            yield number, start, data[start:end]
            start = end


def stretches(texts: Iterable[str | None], table: bytes | None = None) -> Iterator[Stretch]:
    """Whole texts as UTF-8 in stretches of about a megabyte, cut only between texts or at white space.

    ``table`` maps every byte first.  Null and empty texts have no piece.
    """
    held: list[tuple[int, int, bytes]] = []
    size = 0
    for piece in _pieces(texts, table):
        held.append(piece)
        size += len(piece[2]) + 1
        if size >= STRETCH_BYTES:
            yield _stretch(held)
            held, size = [], 0
    if held:
        yield _stretch(held)


def _stretch(held: list[tuple[int, int, bytes]]) -> Stretch:
    data = np.frombuffer(b"\n".join(p[2] for p in held) + b"\n", np.uint8)
    bounds = np.concatenate(([0], np.cumsum([len(p[2]) + 1 for p in held])))
    return Stretch(np.array([p[0] for p in held]), np.array([p[1] for p in held]), bounds, data)


def word_ranges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs without white space."""
    inside = np.concatenate(([False], (data != 32) & ((data < 9) | (data > 13)), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]
