"""Sample distinct SentencePiece segmentations of whole texts, without replacement.

A text's lattice has one edge for every vocabulary piece that matches at a
position.  Pieces are weighted by their rank in the vocabulary, so the lattice
is a probability distribution over all segmentations.  Adding independent
Gumbel noise to the log probability of every segmentation and taking the k
largest sums draws k of them without replacement.  The search never lists
them: the largest sum of a whole subtree is again Gumbel distributed around
the subtree's log mass, so a best-first search expands only the subtree with
the largest sum and draws the sums of its parts below that bound.

No piece spans the start of a word, so the lattice falls into short units:
white space and the word after it.  Equal units share one piece of lattice.
All draws come from a hash of the seed, the row's key and the place in the
text; the result depends on nothing else.
"""

from __future__ import annotations

import heapq
import math
import os
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tideline.llm.hashing import RangeHasher, mix, scatter
from tideline.llm.tables import map_columns

MODEL_FILE = "piece_bpe_32k.model"
UNIT_BYTES = 48
SLOT_BITS = 20
SAMPLES = 2
NEGLIGIBLE = -20.0
TEXT_BYTES = 1_000_000


class PieceIndex:
    """Finds the piece with a given hash by one look into a sparse table.

    Hashes that fall on the same slot are kept sorted beside it.
    """

    def __init__(self, hashes: np.ndarray, ids: np.ndarray) -> None:
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], ids[order]
        slots = self._slot(self.hashes)
        self.table = np.full(1 << SLOT_BITS, -1, np.int32)
        self.table[slots] = np.arange(len(slots))
        crowded, counts = np.unique(slots, return_counts=True)
        self.table[crowded[counts > 1]] = -2

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in the input that hold a piece, and the ids of the pieces."""
        at = self.table[self._slot(hashes)]
        filled = np.flatnonzero(at != -1)
        at = at[filled]
        crowded = at == -2
        at[crowded] = np.minimum(np.searchsorted(self.hashes, hashes[filled[crowded]]), len(self.hashes) - 1)
        hit = self.hashes[at] == hashes[filled]
        return filled[hit], self.ids[at[hit]]


@dataclass
class Vocabulary:
    """Pieces as bytes with plain spaces, their weights, the lengths that occur, and an index by hash."""

    pieces: list[bytes]
    weights: np.ndarray
    byte_ids: np.ndarray
    lengths: list[int]
    index: PieceIndex

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        pieces = [b"" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
                  else bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                  else model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        order = np.argsort([-model.get_score(i) for i in ids], kind="stable")
        rank = np.empty(len(pieces))
        rank[order] = np.arange(len(pieces))
        byte_ids = np.zeros(256, np.int64)
        lengths: dict[int, list[int]] = {}
        for i in ids:
            if model.is_byte(i):
                byte_ids[pieces[i][0]] = i
                rank[i] = len(pieces)
            elif pieces[i]:
                lengths.setdefault(len(pieces[i]), []).append(i)
        members = [i for length in sorted(lengths) for i in lengths[length]]
        ends = np.cumsum([len(pieces[i]) for i in members])
        hasher = RangeHasher(np.frombuffer(b"".join(pieces[i] for i in members), np.uint8))
        index = PieceIndex(hasher.hash(np.concatenate(([0], ends[:-1])), ends), np.array(members))
        return cls(pieces, -np.log(rank + 2), byte_ids, sorted(lengths), index)

    def decode(self, ids: list[int]) -> str:
        """The text of a segmentation; the space put before every text is taken off."""
        return b"".join([self.pieces[i] for i in ids])[1:].decode("utf-8", "surrogatepass")


def default_model_file() -> str:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _units(vocabulary: Vocabulary, data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where units start: at texts, at white space after a word, and in long units wherever no piece could span."""
    starts = np.zeros(len(data) + 1, bool)
    starts[text_starts] = True
    starts[1:-1] |= (data[1:] == 32) & (data[:-1] != 32)
    starts[-1] = True
    edges = np.flatnonzero(starts)
    sizes = np.diff(edges)
    long = np.flatnonzero(sizes > UNIT_BYTES)
    if len(long):
        sizes = sizes[long]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        place = np.repeat(edges[long], sizes) + within
        source, target, _ = Lattice.edges(vocabulary, data[place], np.repeat(sizes, sizes) - within)
        turns = np.bincount(source + 1, minlength=len(place) + 1) - np.bincount(target, minlength=len(place) + 1)
        free = (np.cumsum(turns)[: len(place)] == 0) & ((data[place] & 0xC0) != 0x80)
        edges = np.union1d(edges, place[free])
    return edges


class Lattice:
    """The lattices of many units, as flat arrays over their bytes (states) and edges."""

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        sizes = ends - starts
        first = np.cumsum(sizes) - sizes
        within = np.arange(sizes.sum()) - np.repeat(first, sizes)
        data = data[np.repeat(starts, sizes) + within]
        left = np.repeat(sizes, sizes) - within
        source, target, piece = self.edges(vocabulary, data, left)
        self.first, self.last = first, first + sizes
        self.edge_source, self.edge_target, self.edge_piece = (x.astype(np.int32) for x in (source, target, piece))
        self._weigh(vocabulary.weights[piece], left, len(data))

    @staticmethod
    def edges(vocabulary: Vocabulary, data: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Edges of all pieces, and byte by byte through characters that the vocabulary lacks, in order of their source."""
        hasher = RangeHasher(data)
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        found, here = [], starts
        for length in vocabulary.lengths:
            here = here[left[here] >= length]
            hit, ids = vocabulary.index.find(hasher.hash(here, here + length))
            found.append((here[hit], np.full(len(hit), length), ids))
        source, length, piece = (np.concatenate(f) for f in zip(*found[::-1]))
        char = np.cumsum((data & 0xC0) != 0x80) - 1
        width = np.diff(np.append(starts, len(data)))
        covered = np.zeros(len(starts), bool)
        covered[char[source[length == width[char[source]]]]] = True
        lone = np.flatnonzero(~covered[char]) if len(starts) else np.arange(len(data))
        source = np.concatenate((source, lone))
        length = np.concatenate((length, np.ones(len(lone), np.int64)))
        piece = np.concatenate((piece, vocabulary.byte_ids[data[lone]]))
        order = np.argsort(source, kind="stable")
        return source[order], (source + length)[order], piece[order]

    def _weigh(self, weights: np.ndarray, left: np.ndarray, states: int) -> None:
        """Give each edge its share of the segmentations from its source on.

        ``mass`` is the log of the sum over all ways from a state to its
        unit's end.  States are solved by their distance from there, all units
        at once.
        """
        mass = np.zeros(states + 1)
        remaining = left[self.edge_source]
        remaining = remaining.astype(np.uint16 if len(left) and left.max() < 1 << 16 else np.int64)
        at_end = self.edge_target - self.edge_source == remaining
        order = np.argsort(remaining, kind="stable")
        bounds = np.searchsorted(remaining[order], np.arange(1, int(remaining.max(initial=0)) + 2))
        flow = np.empty(len(weights))
        for low, high in zip(bounds[:-1], bounds[1:]):
            if low == high:
                continue
            edges = order[low:high]
            flow[edges] = weights[edges] + np.where(at_end[edges], 0.0, mass[self.edge_target[edges]])
            sources = self.edge_source[edges]
            opens = np.flatnonzero(np.diff(sources, prepend=-1))
            most = np.maximum.reduceat(flow[edges], opens)
            parts = np.exp(flow[edges] - np.repeat(most, np.diff(np.append(opens, len(edges)))))
            mass[sources[opens]] = most + np.log(np.add.reduceat(parts, opens))
        share = np.exp(flow - mass[self.edge_source])
        running = np.cumsum(share)
        self.offsets = np.searchsorted(self.edge_source, np.arange(states + 1))
        before = np.concatenate(([0.0], running))[self.offsets[self.edge_source]]
        self.reach = running - before
        self.reach[self.offsets[1:][self.offsets[1:] > self.offsets[:-1]] - 1] = 1.0
        self.share = share
        with np.errstate(divide="ignore"):
            self.log_share = np.log(share)
            self.log_rest = np.log(np.where(share > 1 - 1e-12, 0.0, 1 - share))

    def choose(self, state: np.ndarray, draw: np.ndarray) -> np.ndarray:
        """The edge out of each state that a uniform draw falls on; longer pieces come first."""
        edge = self.offsets[state]
        short = np.flatnonzero(self.reach[edge] <= draw)
        while len(short):
            edge[short] += 1
            short = short[self.reach[edge[short]] <= draw[short]]
        return edge

    def walk(self, units: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a way through each unit: all edges in order, and the number of edges of each unit."""
        state, last = self.first[units], self.last[units]
        active, steps = np.arange(len(units)), []
        counts = np.zeros(len(units), np.int64)
        while len(active):
            draw = (mix(keys[active] + scatter(len(steps) + 1)) >> np.uint64(11)).astype(np.float64) * 2.0 ** -53
            edge = self.choose(state, draw)
            steps.append((active, edge))
            counts[active] += 1
            state = self.edge_target[edge]
            going = state < last[active]
            active, state = active[going], state[going]
        offsets = np.cumsum(counts) - counts
        edges = np.empty(int(counts.sum()), np.int64)
        for step, (who, edge) in enumerate(steps):
            edges[offsets[who] + step] = edge
        return edges, counts


class _Draws:
    """Uniform numbers in (0, 1) from a key, one after another."""

    def __init__(self, key: int) -> None:
        self.key, self.block, self.values = np.uint64(key), 0, iter(())

    def next(self) -> float:
        for value in self.values:
            return value
        self.block += 1
        self.values = iter(self.many(self.block, 16).tolist())
        return self.next()

    def many(self, stream: int, count: int) -> np.ndarray:
        bits = mix(mix(self.key + scatter(stream)) + np.arange(count, dtype=np.uint64) * scatter(9))
        return ((bits >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0 ** -52


def _below(mass: np.ndarray | float, bound: float, uniform: np.ndarray | float) -> np.ndarray | float:
    """A Gumbel variable around each log mass, given that it stays below the bound."""
    with np.errstate(over="ignore", invalid="ignore"):
        return np.where(np.isneginf(mass), -np.inf, mass - np.log(np.exp(np.minimum(mass - bound, 700)) - np.log(uniform)))


def top_segmentations(lattice: Lattice, fresh: list[np.ndarray], units: list[np.ndarray], samples: int,
                      key: int) -> list[tuple[np.ndarray, float, float]]:
    """The ``samples`` segmentations of one text with the largest perturbed log probabilities.

    Of the sums along a way, only as many as are still wanted, and one more for
    the threshold, can ever come up.  ``fresh`` holds independent ways through the whole text and ``units`` the
    edge number at which each unit starts in them.  A way that leaves an
    earlier one in some unit goes on with a fresh one from the next unit on.
    Returns (edges, log probability, log inclusion score), best first; fewer
    if the text has fewer segmentations.
    """
    draws = _Draws(key)
    found: list[tuple[np.ndarray, float, np.ndarray, np.ndarray]] = []
    queue: list[tuple] = []

    def add_way(edges: np.ndarray, starts: np.ndarray, bound: float, since: int) -> None:
        log_share = lattice.log_share[edges]
        before = np.concatenate(([0.0], np.cumsum(log_share)))
        found.append((edges, float(before[-1]), before, starts))
        end = max(since, int(np.searchsorted(-before, -NEGLIGIBLE)) + 1)
        rest = before[since:min(end, len(edges))] + lattice.log_rest[edges[since:end]]
        if len(rest):
            sums = _below(rest, bound, draws.many(1000 + len(found), len(rest)))
            most = samples - len(found) + 1
            for at in np.argpartition(-sums, most)[:most] if len(sums) > most else range(len(sums)):
                if sums[at] > -np.inf:
                    heapq.heappush(queue, (-float(sums[at]), len(found), since + int(at), (int(edges[since + at]),)))

    add_way(fresh[0], units[0], -math.log(-math.log(draws.next())), 0)
    while queue and len(found) < samples:
        bound, way, at, taken = heapq.heappop(queue)
        edges, _, before, starts = found[way - 1]
        state = lattice.edge_source[edges[at]]
        options = [e for e in range(lattice.offsets[state], lattice.offsets[state + 1]) if e not in taken and lattice.share[e] > 0]
        left = draws.next() * sum(lattice.share[e] for e in options)
        for edge in options:
            left -= lattice.share[edge]
            if left < 0:
                break
        others = sum(lattice.share[e] for e in options if e != edge)
        if others > 0:
            more = float(_below(before[at] + math.log(others), -bound, draws.next()))
            heapq.heappush(queue, (-more, way, at, (*taken, edge)))
        unit = int(np.searchsorted(starts, at, side="right")) - 1
        unit_end = lattice.last[np.searchsorted(lattice.first, state, side="right") - 1]
        branch = [edge]
        while lattice.edge_target[branch[-1]] < unit_end:
            branch.append(int(lattice.choose(lattice.edge_target[branch[-1:]], np.array([draws.next()]))[0]))
        new, new_starts = fresh[len(found)], units[len(found)]
        resume = new_starts[unit + 1] if unit + 1 < len(new_starts) else len(new)
        shift = at + len(branch) - resume
        add_way(np.concatenate((edges[:at], branch, new[resume:])),
                np.concatenate((starts[: unit + 1], new_starts[unit + 1:] + shift)), -bound, at + 1)
    limit = -queue[0][0] if queue else -math.inf
    return [(edges, total, _log_inclusion(total - limit)) for edges, total, _, _ in found]


def _log_inclusion(excess: float) -> float:
    """log(1 - exp(-exp(excess))): the chance that a segmentation's noise lifts it above the first one left out."""
    if excess > 3:
        return 0.0
    return excess if excess < -30 else math.log(-math.expm1(-math.exp(excess)))


def segment_texts(vocabulary: Vocabulary, keys: list[int], texts: list[str], samples: int,
                  seed: int) -> list[tuple[int, int, np.ndarray, float, float]]:
    """(text number, sample number, piece ids, log probability, log inclusion score) for every text and sample."""
    data = [b" " + text.encode("utf-8", "surrogatepass") for text in texts]
    text_starts = np.concatenate(([0], np.cumsum([len(d) for d in data])))
    joined = np.frombuffer(b"".join(data), np.uint8)
    edges = _units(vocabulary, joined, text_starts[:-1])
    hashes = RangeHasher(joined).hash(edges[:-1], edges[1:])
    _, where, unit = np.unique(hashes, return_index=True, return_inverse=True)
    lattice = Lattice(vocabulary, joined, edges[:-1][where], edges[1:][where])
    unit_bounds = np.searchsorted(edges, text_starts)
    row_keys = mix(mix(np.array(keys, np.int64).view(np.uint64)) + scatter(seed + 1))
    counts = np.diff(unit_bounds)
    number = np.arange(len(unit)) - np.repeat(unit_bounds[:-1], counts)
    unit_keys = mix(np.repeat(row_keys, counts) + number.astype(np.uint64) * scatter(11))
    ways = []
    for sample in range(samples):
        drawn, sizes = lattice.walk(unit, mix(unit_keys + scatter(13 + sample)))
        ways.append((drawn, np.concatenate(([0], np.cumsum(sizes)))))
    out = []
    for i in range(len(texts)):
        low, high = unit_bounds[i], unit_bounds[i + 1]
        fresh = [drawn[at[low]: at[high]] for drawn, at in ways]
        starts = [at[low:high] - at[low] for _, at in ways]
        for sample, (path, total, inclusion) in enumerate(top_segmentations(lattice, fresh, starts, samples, int(row_keys[i]))):
            out.append((i, sample, lattice.edge_piece[path].astype(np.int32), total, inclusion))
    return out


def sample_segmentations(docs: DataFrame, model_file: str | None = None, samples: int = SAMPLES, seed: int = 0) -> DataFrame:
    """Up to ``samples`` distinct segmentations of every document: doc_id, sample, pieces, log_prob, log_inclusion.

    ``pieces`` are vocabulary ids of the whole text.  ``log_inclusion`` is the
    log of the chance that the segmentation would be among the chosen ones,
    given the threshold that the search ended at.  Null and empty texts have
    one segmentation, the lone space put before every text.  Rows that repeat
    an id and text repeat their segmentations.  Past a point where a way's own
    chance falls below e^-20, the search opens no branch: segmentations that
    leave a likelier way only there are never drawn.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file or default_model_file()))

    def segment(columns: dict[str, list]) -> dict[str, list]:
        import pyarrow as pa

        ids = columns["doc_id"]
        number, sample, pieces, total, inclusion = zip(*segment_texts(
            shared.value, [x or 0 for x in ids], [t or "" for t in columns["text"]], samples, seed))
        offsets = np.concatenate(([0], np.cumsum([len(p) for p in pieces])))
        return {"doc_id": [ids[i] for i in number], "sample": list(sample),
                "pieces": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(pieces))),
                "log_prob": list(total), "log_inclusion": list(inclusion)}

    return map_columns(docs.select("doc_id", "text"), segment,
                       "doc_id long, sample int, pieces array<int>, log_prob double, log_inclusion double", TEXT_BYTES)


def decode_segmentations(segmentations: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id, sample and the text that the pieces spell."""
    shared = segmentations.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file or default_model_file()))

    def decode(columns: dict[str, list]) -> dict[str, list]:
        return {"doc_id": columns["doc_id"], "sample": columns["sample"],
                "text": [shared.value.decode(pieces or []) for pieces in columns["pieces"]]}

    return map_columns(segmentations.select("doc_id", "sample", "pieces"), decode, "doc_id long, sample int, text string")
