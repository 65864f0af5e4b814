"""Word shingles of whole texts as 64-bit hashes, and their SuperMinHash signatures.

Words are maximal runs of anything but space, tab, line feed, vertical tab,
form feed and carriage return, with A-Z lower-cased.  A document's set holds
its distinct runs of ``width`` words; a shorter document has its whole word
sequence as its one member, and a document without words has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from tideline.llm.hashing import STRETCH_BYTES, RangeHasher, mix, scatter

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
PIECE_WORDS = 50_000


def _pieces(texts: Iterable[str | None], width: int) -> Iterator[tuple[int, int, bytes]]:
    """(text number, words per run, words joined by spaces) for stretches of at most PIECE_WORDS runs."""
    for number, text in enumerate(texts):
        words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
        span = min(width, len(words))
        for i in range(0, len(words) - span + 1 if words else 0, PIECE_WORDS):
            yield number, span, b" ".join(words[i: i + PIECE_WORDS + span - 1]) + b" "


def _hash_runs(pieces: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word run of the pieces, and the text number of each."""
    data = np.frombuffer(b"".join(p[2] for p in pieces), np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], ends[:-1] + 1))
    last_words = np.searchsorted(ends, np.cumsum([len(p[2]) for p in pieces]) - 1) + 1
    counts = np.diff(last_words, prepend=0)
    spans = np.repeat([p[1] for p in pieces], counts)
    first = np.flatnonzero(np.arange(len(ends)) + spans <= np.repeat(last_words, counts))
    hashes = RangeHasher(data).hash(starts[first], ends[first + spans[first] - 1])
    return hashes, np.repeat([p[0] for p in pieces], counts)[first]


def shingle_sets(texts: list[str | None], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct run hashes of every text, end to end, and the offsets where each text begins.

    Text ``i`` owns ``hashes[offsets[i]:offsets[i + 1]]``.
    """
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    held, size = [], 0
    for piece in _pieces(texts, width):
        held.append(piece)
        size += len(piece[2])
        if size >= STRETCH_BYTES:
            parts.append(_hash_runs(held))
            held, size = [], 0
    if held:
        parts.append(_hash_runs(held))
    if not parts:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    hashes, owners = (np.concatenate(p) for p in zip(*parts))
    bounds = np.searchsorted(owners, np.arange(len(texts) + 1))
    for low, high in zip(bounds[:-1], bounds[1:]):
        hashes[low:high].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[fresh], np.concatenate(([0], np.cumsum(fresh)))[bounds]


def super_minhash(hashes: np.ndarray, offsets: np.ndarray, slots: int) -> np.ndarray:
    """A row of ``slots`` values per set; the share of equal slots estimates Jaccard similarity.

    Each member visits the slots in the order of a permutation of its own and
    brings its visit number as the leading part of its value, so it competes
    for different slots at different visits.  Once every slot of a set has a
    value from the current visit or an earlier one, later visits cannot lower
    any, and the set is done.  ``slots`` must be prime and below 256: the
    permutations are ``start + step * visit``.  Rows of empty sets hold the
    largest value throughout.
    """
    sets = len(offsets) - 1
    best = np.full((sets, slots), np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(offsets))
    slot = ((hashes >> np.uint64(32)) % np.uint64(slots)).astype(np.int64)
    step = ((hashes & np.uint64(0xFFFFFFFF)) % np.uint64(slots - 1)).astype(np.int64) + 1
    for visit in range(slots):
        if not len(hashes):
            break
        draw = mix(hashes + scatter(visit + 1)) >> np.uint64(8)
        np.minimum.at(best.reshape(-1), owner * slots + slot, draw | np.uint64(visit << 56))
        going = ((best >> np.uint64(56)).max(axis=1) > visit)[owner]
        if not going.all():
            hashes, owner, slot, step = hashes[going], owner[going], slot[going], step[going]
        slot = (slot + step) % slots
    return best
