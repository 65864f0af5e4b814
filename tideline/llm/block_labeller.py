"""A bidirectional LSTM in numpy that labels the text blocks of a page, each in view of all the others.

A block enters as two vectors: one for its element path (the sum of the learned
vectors of the elements, classes and ids on it, and of the block's length and
share of links), one for its words (the mean of their learned vectors).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

from tideline.llm.blocks import FEATURES, PageReader
from tideline.llm.hashing import RangeHasher, stretches, word_ranges
from tideline.llm.layouts import practice_page

SIZE = 12
HIDDEN = 16
WORD_BITS = 14
PAGES = 2_000
EPOCHS = 5
PAGES_PER_STEP = 25
RATE = 0.01
CELLS_PER_STEP = 1 << 14


def word_rows(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The table rows of the texts' lower-cased words, with the number of the text of each."""
    for part in stretches(text.lower() for text in texts):
        starts, ends = word_ranges(part.data)
        piece = np.searchsorted(part.bounds, starts, side="right") - 1
        hashes = RangeHasher(part.data).hash(starts, ends)
        yield (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), part.owners[piece]


class PageInput:
    """The features of a reader's blocks: those on every path, in order of depth, and the words."""

    def __init__(self, reader: PageReader) -> None:
        table = reader.table
        self.counts, self.paths, self.shapes = (np.array(x, np.int64) for x in (reader.counts, reader.paths, reader.shapes))
        self.words = list(word_rows(reader.texts))
        self.parents, depths = np.array(table.parents), np.array(table.depths)
        self.nodes = np.repeat(np.arange(len(depths)), [len(f) for f in table.features])
        self.features = np.array([f for features in table.features for f in features])
        order = np.argsort(depths, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depths[order])) + 1)
        self.scale = 1 / np.sqrt(depths + 1.0)[:, None]

    def sums(self, vectors: np.ndarray) -> np.ndarray:
        """The sum of the feature vectors along every path."""
        total = np.zeros((len(self.parents), SIZE))
        np.add.at(total, self.nodes, vectors[self.features])
        for level in self.levels[1:]:
            total[level] += total[self.parents[level]]
        return total * self.scale

    def spread(self, error: np.ndarray, gradient: np.ndarray) -> None:
        """Add the gradient of every feature's vector, given that of every path's sum."""
        error = error * self.scale
        for level in reversed(self.levels[1:]):
            np.add.at(error, self.parents[level], error[level])
        np.add.at(gradient, self.features, error[self.nodes])


def sequences(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the blocks of several pages in a (pages x longest) grid, read forwards and backwards; unused cells hold 0."""
    steps = np.arange(counts.max(initial=0))
    first = (np.cumsum(counts) - counts)[:, None]
    used = steps < counts[:, None]
    return np.where(used, first + steps, 0), np.where(used, first + counts[:, None] - 1 - steps, 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def run_lstm(inputs: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of every step (pages x steps x HIDDEN), and what learning needs."""
    hidden, cell = np.zeros((2, len(inputs), HIDDEN))
    states, kept = np.zeros((*inputs.shape[:2], HIDDEN)), []
    for step in range(inputs.shape[1]):
        seen = np.concatenate((inputs[:, step], hidden, np.ones((len(inputs), 1))), axis=1)
        gates = seen @ weights
        take, keep, give = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
        new, old = np.tanh(gates[:, 3 * HIDDEN:]), cell
        cell = keep * old + take * new
        out = np.tanh(cell)
        hidden = give * out
        states[:, step] = hidden
        kept.append((seen, take, keep, give, new, old, out))
    return states, kept


def learn_lstm(error: np.ndarray, kept: list, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of the weights, given those of the hidden states."""
    gradient, inputs = np.zeros_like(weights), np.zeros((*error.shape[:2], weights.shape[0] - HIDDEN - 1))
    hidden, cell = np.zeros((2, len(error), HIDDEN))
    for step in range(len(kept) - 1, -1, -1):
        seen, take, keep, give, new, old, out = kept[step]
        hidden = hidden + error[:, step]
        cell = cell + hidden * give * (1 - out ** 2)
        gates = np.concatenate((cell * new * take * (1 - take), cell * old * keep * (1 - keep),
                                hidden * out * give * (1 - give), cell * take * (1 - new ** 2)), axis=1)
        gradient += seen.T @ gates
        back = gates @ weights.T
        inputs[:, step], hidden = back[:, :-HIDDEN - 1], back[:, -HIDDEN - 1: -1]
        cell = cell * keep
    return inputs, gradient


class BlockLabeller:
    """Chance of every block to be main text."""

    def __init__(self, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        wide = 2 * SIZE + HIDDEN + 1
        self.tables = {
            "features": random.normal(0, 0.3, (FEATURES, SIZE)), "words": np.zeros((1 << WORD_BITS, SIZE)),
            "ahead": random.normal(0, 0.2, (wide, 4 * HIDDEN)), "behind": random.normal(0, 0.2, (wide, 4 * HIDDEN)),
            "layer": random.normal(0, 0.2, 2 * HIDDEN + 1)}

    def _vectors(self, pages: PageInput) -> np.ndarray:
        by_path = pages.sums(self.tables["features"])[pages.paths] + self.tables["features"][pages.shapes]
        by_word, words = np.zeros((len(pages.paths), SIZE)), np.zeros(len(pages.paths))
        for rows, owners in pages.words:
            if len(rows):
                starts = np.flatnonzero(np.diff(owners, prepend=-1))
                np.add.at(by_word, owners[starts], np.add.reduceat(self.tables["words"][rows], starts))
                np.add.at(words, owners, 1)
        return np.concatenate((by_path, by_word / np.maximum(words, 1)[:, None]), axis=1)

    def scores(self, reader: PageReader) -> np.ndarray:
        """A score from 0 to 1 for every block of the reader; pages of similar length share a step."""
        result = np.zeros(len(reader.texts))
        if not len(result):
            return result
        pages = PageInput(reader)
        vectors, counts, at = self._vectors(pages), pages.counts, 0
        first, order = np.cumsum(counts) - counts, np.argsort(-counts, kind="stable")
        while at < len(order) and counts[order[at]]:
            some = order[at: at + max(1, CELLS_PER_STEP // int(counts[order[at]]))]
            blocks = np.concatenate([np.arange(first[p], first[p] + counts[p]) for p in some])
            result[blocks] = self._label(vectors[blocks], counts[some])[0]
            at += len(some)
        return result

    def _label(self, vectors: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, tuple]:
        forwards, backwards = sequences(counts)
        used = np.arange(forwards.shape[1]) < counts[:, None]
        states, kept = np.zeros((len(vectors), 2 * HIDDEN + 1)), []
        states[:, -1] = 1
        for number, (grid, name) in enumerate(((forwards, "ahead"), (backwards, "behind"))):
            hidden, steps = run_lstm(vectors[grid], self.tables[name])
            states[grid[used], number * HIDDEN: (number + 1) * HIDDEN] = hidden[used]
            kept.append((grid, name, steps))
        return _sigmoid(states @ self.tables["layer"]), (states, used, kept)

    def learn(self, pages: PageInput, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of all tables for the mean error of the pages' blocks."""
        gradients = {name: np.zeros_like(table) for name, table in self.tables.items()}
        vectors = self._vectors(pages)
        scores, (states, used, kept) = self._label(vectors, pages.counts)
        error = (scores - labels) / len(labels)
        gradients["layer"] = states.T @ error
        back, incoming = np.outer(error, self.tables["layer"]), np.zeros_like(vectors)
        for number, (grid, name, steps) in enumerate(kept):
            part = np.where(used[..., None], back[grid, number * HIDDEN: (number + 1) * HIDDEN], 0)
            inputs, gradients[name] = learn_lstm(part, steps, self.tables[name])
            incoming[grid[used]] += inputs[used]
        by_path = np.zeros((len(pages.parents), SIZE))
        np.add.at(by_path, pages.paths, incoming[:, :SIZE])
        pages.spread(by_path, gradients["features"])
        np.add.at(gradients["features"], pages.shapes, incoming[:, :SIZE])
        for rows, owners in pages.words:
            counts = np.bincount(owners, minlength=len(labels))[owners]
            np.add.at(gradients["words"], rows, incoming[owners, SIZE:] / counts[:, None])
        return gradients


@cache
def train_labeller(pages: int = PAGES, seed: int = 0) -> BlockLabeller:
    """Learn from practice pages, by Adam on small batches of pages of similar length.  The same arguments give the same model."""
    random, batches = np.random.default_rng(seed), []
    practice = sorted((practice_page(random) for _ in range(pages)), key=lambda page: len(page[1]))
    for at in range(0, pages, PAGES_PER_STEP):
        reader, labels = PageReader(), []
        for page, known in practice[at: at + PAGES_PER_STEP]:
            reader.read(page)
            labels += known
        batches.append((PageInput(reader), np.array(labels)))
    model = BlockLabeller(seed)
    means = {name: np.zeros_like(table) for name, table in model.tables.items()}
    squares = {name: np.zeros_like(table) for name, table in model.tables.items()}
    steps = [i for _ in range(EPOCHS) for i in random.permutation(len(batches))]
    for step, at in enumerate(steps, 1):
        for name, gradient in model.learn(*batches[at]).items():
            means[name] += 0.1 * (gradient - means[name])
            squares[name] += 0.01 * (gradient ** 2 - squares[name])
            size = np.sqrt(squares[name] / (1 - 0.99 ** step)) + 1e-6
            model.tables[name] -= RATE * (1 - (step - 1) / len(steps)) * means[name] / (1 - 0.9 ** step) / size
    return model
