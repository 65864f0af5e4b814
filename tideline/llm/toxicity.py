"""Tag toxic spans with a linear-chain conditional random field.

Labels exist per document, so tokens are labelled from them: a token of a
toxic document is toxic if one of its features (the word, or its first four to
six bytes) occurs in many toxic documents and hardly ever in others, by more
than chance would bring about among all features.  The field is trained on
these tokens, with weights for the features of toxic tokens and for the
``KNOWN_FEATURES`` commonest others.  Of the sequences without a toxic token,
every ``CLEAN_STRIDE``-th takes part and counts as that many.

The field reads a text in sequences of ``SEQUENCE`` tokens, and forward-backward gives each token's probability of
being toxic.  The largest one is the document's score, and runs of likely
tokens are the offending spans.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from tideline.llm.hashing import RangeHasher, Stretch, mix, scatter, stretches, word_ranges
from tideline.llm.labelled import labelled_sample
from tideline.llm.licenses import WORD_BYTES
from tideline.llm.shingles import shingle_sets
from tideline.llm.tables import map_columns

PREFIXES = (4, 5, 6)
SEQUENCE = 64
SAMPLE_OF_EACH = 3_000
TOXIC_SHARE = 0.01
TOXIC_ODDS = 30
KNOWN_FEATURES = 20_000
CLEAN_STRIDE = 8
STEPS = 60


def token_features(part: Stretch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature hashes (one row per token), token starts and ends."""
    starts, ends = word_ranges(part.data)
    hasher = RangeHasher(part.data)
    columns = [hasher.hash(starts, ends)]
    columns += [mix(hasher.hash(starts, np.minimum(starts + n, ends)) + scatter(n)) for n in PREFIXES]
    return np.stack(columns, axis=1), starts, ends


def _to_sequences(tokens: int, first_of_piece: np.ndarray) -> tuple[np.ndarray, int]:
    """The cell of each token in a grid of SEQUENCE rows; every piece starts a new column."""
    lengths = np.diff(np.append(first_of_piece, tokens))
    columns = -(-lengths // SEQUENCE)
    within = np.arange(tokens) - np.repeat(first_of_piece, lengths)
    column = np.repeat(np.cumsum(columns) - columns, lengths) + within // SEQUENCE
    width = int(columns.sum())
    return within % SEQUENCE * width + column, width


def _messages(evidence: np.ndarray, links: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds of the toxic tag along the rows of the grid.

    ``links[a, b]`` is the score of tag b following tag a.  ``real`` marks the
    cells that hold a token; those after a sequence's last one say nothing.
    """
    weight = np.exp(links)
    forward, backward = evidence.copy(), np.zeros_like(evidence)
    for t in range(1, len(evidence)):
        odds = np.exp(np.minimum(forward[t - 1], 50))
        forward[t] += np.log((weight[0, 1] + weight[1, 1] * odds) / (weight[0, 0] + weight[1, 0] * odds))
    for t in range(len(evidence) - 2, -1, -1):
        odds = np.exp(np.minimum(evidence[t + 1] + backward[t + 1], 50))
        backward[t] = np.where(real[t + 1], np.log((weight[1, 0] + weight[1, 1] * odds) / (weight[0, 0] + weight[0, 1] * odds)), 0)
    return forward, backward


@dataclass
class ToxicityModel:
    """Known features in order with their weights, the constant and the scores between neighbouring tags."""

    features: np.ndarray
    weights: np.ndarray
    constant: float
    links: np.ndarray

    def evidence(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.constant)
        if len(self.features):
            for column in features.T:
                at = np.minimum(np.searchsorted(self.features, column), len(self.features) - 1)
                total += np.where(self.features[at] == column, self.weights[at], 0.0)
        return total

    def tag(self, part: Stretch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's probability of being toxic, token starts and ends."""
        features, starts, ends = token_features(part)
        if not len(starts):
            return np.zeros(0), starts, ends
        first = np.unique(np.searchsorted(starts, part.bounds[:-1]))
        cells, width = _to_sequences(len(starts), first[first < len(starts)])
        grid, real = np.zeros(SEQUENCE * width), np.zeros(SEQUENCE * width, bool)
        grid[cells], real[cells] = self.evidence(features), True
        forward, backward = _messages(grid.reshape(SEQUENCE, width), self.links, real.reshape(SEQUENCE, width))
        return 1 / (1 + np.exp(-(forward + backward).reshape(-1)[cells])), starts, ends

    def scan(self, texts: list[str | None], likely: float = 0.5) -> tuple[np.ndarray, list[str]]:
        """Score and offending spans of each text: ``start:end`` in code points, comma-joined."""
        scores, spans = np.zeros(len(texts)), [[] for _ in texts]
        for part in stretches(texts, WORD_BYTES):
            chance, starts, ends = self.tag(part)
            piece = np.searchsorted(part.bounds, starts, side="right") - 1
            np.maximum.at(scores, part.owners[piece], chance)
            hits = np.flatnonzero(chance >= likely)
            opens = np.flatnonzero((np.diff(hits, prepend=-2) > 1) | (np.diff(piece[hits], prepend=-1) != 0))
            for low, high in zip(opens, [*opens[1:], len(hits)]):
                a, b = hits[low], hits[high - 1]
                offset = int(part.before[piece[a]] - part.bounds[piece[a]])
                spans[part.owners[piece[a]]].append((int(starts[a]) + offset, int(ends[b]) + offset))
        return scores, [_in_code_points(text, found) for text, found in zip(texts, spans)]


def _in_code_points(text: str | None, spans: list[tuple[int, int]]) -> str:
    if not spans:
        return ""
    follows = (np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8) & 0xC0) != 0x80
    points = np.concatenate(([0], np.cumsum(follows)))
    return ",".join(f"{points[a]}:{points[b]}" for a, b in spans)


def _without_near_copies(texts: list[str]) -> list[int]:
    """Numbers of the texts that share none of three minimum shingle hashes with an earlier one.

    Copies of one text would make all its words look toxic.
    """
    seen, kept = set(), []
    for i, text in enumerate(texts):
        hashes, _ = shingle_sets([text])
        keys = {(n, int(mix(hashes + scatter(n)).min())) for n in range(3)} if len(hashes) else {text}
        if seen.isdisjoint(keys):
            kept.append(i)
        seen |= keys
    return kept


def train_toxicity(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Learn from texts with labels 0 and 1; without toxic ones, every text scores close to 0."""
    kept = _without_near_copies(texts)
    documents, toxic = [texts[i] for i in kept], np.array([labels[i] for i in kept], bool)
    parts = [(toxic[part.owners], part, *token_features(part)[:2]) for part in stretches(documents, WORD_BYTES)]
    held: list[list[np.ndarray]] = [[], []]
    for labels_of_piece, part, features, starts in parts:
        owners = np.searchsorted(part.bounds, starts, side="right") - 1
        for piece in range(len(part.owners)):
            held[int(labels_of_piece[piece])].append(np.unique(features[owners == piece]))
    if not toxic.any():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -9.0, np.zeros((2, 2)))
    (clean, in_clean), (bad, in_bad) = (
        np.unique(np.concatenate(h or [np.zeros(0, np.uint64)]), return_counts=True) for h in held)
    at = np.minimum(np.searchsorted(clean, bad), max(len(clean) - 1, 0))
    also = np.where(clean[at] == bad, in_clean[at], 0) if len(clean) else np.zeros(len(bad))
    share, other = in_bad / toxic.sum(), (also + 0.5) / max((~toxic).sum(), 1)
    prior, both = toxic.mean(), in_bad + also
    surprise = in_bad * np.log(in_bad / (both * prior)) + also * np.log(np.maximum(also, 1) / (both * max(1 - prior, 1e-9)))
    strong = bad[(share >= TOXIC_SHARE) & (share >= TOXIC_ODDS * other) & (surprise >= 1.5 * np.log(len(bad)))]
    common = clean[np.argsort(-in_clean, kind="stable")[:KNOWN_FEATURES]]
    known = np.unique(np.concatenate((strong, common)))

    columns, answers, counts, width = [], [], [], 0
    for labels_of_piece, part, features, starts in parts:
        owners = np.searchsorted(part.bounds, starts, side="right") - 1
        first = np.unique(np.searchsorted(starts, part.bounds[:-1]))
        cells, wide = _to_sequences(len(starts), first[first < len(starts)])
        answer = np.isin(features, strong).any(axis=1) & labels_of_piece[owners]
        column = cells % wide
        wanted = np.unique(column[answer])
        chosen = np.union1d(wanted, np.arange(0, wide, CLEAN_STRIDE))
        counts.append(np.where(np.isin(chosen, wanted), 1, CLEAN_STRIDE))
        keep = np.isin(column, chosen)
        place = cells[keep] // wide, width + np.searchsorted(chosen, column[keep])
        at = np.minimum(np.searchsorted(known, features[keep]), len(known) - 1)
        columns.append((*place, np.where(known[at] == features[keep], at, len(known))))
        answers.append(answer[keep])
        width += len(chosen)
    row, column = (np.concatenate([c[i] for c in columns]) for i in (0, 1))
    ids, answer = np.concatenate([c[2] for c in columns]), np.concatenate(answers)
    return _descend(known, ids, row, column, answer, np.concatenate(counts))


def _descend(known: np.ndarray, ids: np.ndarray, row: np.ndarray, column: np.ndarray, answer: np.ndarray,
             counts: np.ndarray) -> ToxicityModel:
    """Maximize the tags' likelihood by adaptive gradient steps; a sequence counts as often as ``counts`` says."""
    width = len(counts)
    truth = np.zeros((SEQUENCE, width), bool)
    truth[row, column] = answer
    real = np.zeros((SEQUENCE, width), bool)
    real[row, column] = True
    pairs = real[1:] & real[:-1]
    seen_pairs = np.array([[((pairs & (truth[:-1] == a) & (truth[1:] == b)) * counts).sum() for b in (0, 1)] for a in (0, 1)])
    weights, links, constant = np.zeros(len(known) + 1), np.zeros((2, 2)), -3.0
    squares = [np.full(len(known) + 1, 1e-6), np.full((2, 2), 1e-6), 1e-6]
    for _ in range(STEPS):
        evidence = np.full((SEQUENCE, width), constant)
        evidence[row, column] += weights[ids].sum(axis=1)
        forward, backward = _messages(evidence, links, real)
        error = (1 / (1 + np.exp(-(forward + backward)[row, column])) - answer) * counts[column]
        after = np.exp(np.clip((evidence + backward)[1:], -50, 50))
        before = np.exp(np.clip(forward[:-1], -50, 50))
        joint = np.stack([np.exp(links[0, 0]) + 0 * after, np.exp(links[0, 1]) * after,
                          np.exp(links[1, 0]) * before, np.exp(links[1, 1]) * before * after])
        expected = (joint / joint.sum(axis=0) * (pairs * counts)).sum(axis=(1, 2)).reshape(2, 2)
        slopes = [np.bincount(ids.reshape(-1), np.repeat(error, ids.shape[1]), len(known) + 1) + 0.01 * weights,
                  expected - seen_pairs + 0.01 * links, error.sum()]
        slopes[0][-1] = 0
        squares = [s + g * g for s, g in zip(squares, slopes)]
        weights, links, constant = (v - 0.5 * g / np.sqrt(s) for v, g, s in zip((weights, links, constant), slopes, squares))
    useful = np.abs(weights[:-1]) > 0.05
    return ToxicityModel(known[useful], weights[:-1][useful], float(constant), links)


def fit_toxicity(docs: DataFrame, labels: DataFrame, train: Column) -> ToxicityModel:
    """Learn ``toxic`` from at most ``SAMPLE_OF_EACH`` labelled documents of either class."""
    return train_toxicity(*labelled_sample(docs, labels, "toxic", train, SAMPLE_OF_EACH))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """doc_id, score (0 to 1, higher is more toxic), predicted (1 from the threshold on) and spans of every whole text.

    Texts without words, null ones too, score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(columns: dict[str, list]) -> dict[str, list]:
        scores, spans = shared.value.scan(columns["text"])
        return {"doc_id": columns["doc_id"], "score": scores.tolist(),
                "predicted": (scores >= threshold).astype(int).tolist(), "spans": spans}

    return map_columns(docs.select("doc_id", "text"), score, "doc_id long, score double, predicted int, spans string")
