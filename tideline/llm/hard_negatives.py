"""Hard negatives for contrastive training: rows of other labels that score close to an anchor's positives.

Scores are integer inner products, and finding the best ones exactly would
take one product per anchor and row.  Most are ruled out by short codes:

* A vector is written as a sum of ``CODES`` sign patterns, each under its own
  random rotation.  A pattern takes one bit per dimension, and its alignment
  with what the patterns before it left over is stored beside it, as is the
  length of what remains in the end.
* The anchor's product with a pattern is a weighted sum of popcounts, as the
  rotated anchor is held in ``PLANES`` bit planes.
* By the Cauchy-Schwarz inequality, the remainder and the rounding move the
  score by no more than the product of the lengths.  So every row has an
  interval that certainly holds its score.

Rows whose interval can still reach a result are scored in integers, so the
result is that of a full comparison.  Rows and anchors meet in blocks of
bounded size, and only the best of each block leave it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideline.llm.tables import count_rows, map_columns, materialize
from tideline.session import ship_package

SCALE = 256
LARGEST = 1 << 26
CODES = 5
PLANES = 6
ROWS_PER_BLOCK = 16_384
ANCHORS_PER_BLOCK = 4_096
FEWEST_BLOCKS = 24
ANCHORS_PER_STEP = 32
FIRST_SCORED = 4
SLACK = 1e-6

Scored = tuple[np.ndarray, np.ndarray]


@cache
def rotations(dimensions: int) -> np.ndarray:
    """One random rotation per code, the same everywhere."""
    draws = np.random.default_rng(dimensions).standard_normal((CODES, dimensions, dimensions))
    return np.linalg.qr(draws)[0] if dimensions else draws


def _words(bits: np.ndarray) -> np.ndarray:
    """Bits along the last axis packed into 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    padding = [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(packed, padding)).view(np.uint64)


@dataclass
class Block:
    """Rows with their integer components, codes and, per code, alignments (last: length of the remainder)."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes (rows x codes x words) and lengths (rows x codes + 1) of integer vectors."""
    left, codes, lengths = values.astype(np.float64), [], []
    for turn in rotations(values.shape[1]):
        turned = left @ turn.T
        signs = turned >= 0
        pattern = np.where(signs, 1.0, -1.0) / np.sqrt(max(values.shape[1], 1))
        alignment = (turned * pattern).sum(axis=1)
        codes.append(_words(signs))
        lengths.append(alignment)
        left = (turned - alignment[:, None] * pattern) @ turn
    return np.stack(codes, axis=1), np.stack([*lengths, np.linalg.norm(left, axis=1)], axis=1)


def intervals(anchors: np.ndarray, block: Block) -> Scored:
    """Estimated score of every anchor (rows) and row of the block (columns), and how far it can be off."""
    dimensions = anchors.shape[1]
    size = np.linalg.norm(anchors.astype(np.float64), axis=1)
    estimate = np.zeros((len(anchors), len(block.ids)))
    reach = np.outer(size, block.lengths[:, -1] + SLACK * np.abs(block.lengths).sum(axis=1)) + SLACK
    weights = 1 << np.arange(PLANES)
    for number, turn in enumerate(rotations(dimensions)):
        turned = anchors @ turn.T
        lowest = turned.min(axis=1, keepdims=True, initial=0)
        step = (turned.max(axis=1, keepdims=True, initial=0) - lowest) / (weights.sum())
        steps = np.rint((turned - lowest) / np.where(step > 0, step, 1)).astype(np.int64)
        planes = _words((steps[:, None, :] & weights[None, :, None]) > 0)
        code, alignment = block.codes[:, number], block.lengths[:, number]
        counted = np.zeros(estimate.shape, np.int64)
        for plane in range(PLANES):
            for word in range(code.shape[1]):
                counted += np.bitwise_count(planes[:, plane, word, None] & code[None, :, word]).astype(np.int64) << plane
        ones = np.bitwise_count(code).sum(axis=1, dtype=np.int64)
        product = lowest * (2 * ones - dimensions) + step * (2 * counted - steps.sum(axis=1, keepdims=True))
        estimate += product * alignment / np.sqrt(max(dimensions, 1))
        reach += np.outer(np.linalg.norm(turned - lowest - step * steps, axis=1), np.abs(alignment))
    return estimate, reach


def highest(anchor: np.ndarray, block: Block, estimate: np.ndarray, reach: np.ndarray, allowed: np.ndarray, most: int,
            positive: int | None = None, window: tuple[int, int] = (0, 0)) -> Scored:
    """Row numbers and exact scores of the ``most`` best allowed rows, best first, ties by smaller id.

    With a ``positive`` score, only scores within ``window`` percent of it count.
    """
    def score(rows: np.ndarray) -> Scored:
        scores = block.values[rows].astype(np.int64) @ anchor.astype(np.int64)
        if positive is not None:
            fits = (100 * scores >= window[0] * positive) & (100 * scores <= window[1] * positive)
            rows, scores = rows[fits], scores[fits]
        best = np.lexsort((block.ids[rows], -scores))[:most]
        return rows[best], scores[best]

    upper, ceiling = estimate + reach, np.inf
    if positive is not None:
        ceiling = window[1] * positive / 100
        allowed = allowed & (upper >= window[0] * positive / 100) & (estimate - reach <= ceiling)
    rows = np.flatnonzero(allowed)
    if len(rows) > FIRST_SCORED * most:
        likely = np.where(estimate[rows] <= ceiling, estimate[rows], -np.inf)
        found = score(rows[np.argpartition(-likely, FIRST_SCORED * most)[: FIRST_SCORED * most]])[1]
        if len(found) == most:
            rows = rows[upper[rows] >= found[-1]]
    return score(rows)


def _encode_columns(columns: dict[str, list]) -> dict[str, list]:
    values = np.array(columns["embedding"], np.float64).reshape(len(columns["vec_id"]), -1)
    values = np.clip(np.floor(SCALE * values), -LARGEST, LARGEST).astype(np.int32)
    codes, lengths = encode(values)
    packed = {name: [row.tobytes() for row in array] for name, array in (("values", values), ("codes", codes), ("lengths", lengths))}
    return {**{c: columns[c] for c in ("vec_id", "label", "anchor")}, **packed}


def _block(table) -> Block:
    """A block from an Arrow table."""
    def unpack(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), kind).reshape(len(table), -1)

    return Block(np.array(table["vec_id"], np.int64), np.array(table["label"], np.int64), unpack("values", np.int32),
                 unpack("codes", np.uint64).reshape(len(table), CODES, -1), unpack("lengths", np.float64))


def _meet(anchors: DataFrame, rows: DataFrame, answer, schema: str) -> DataFrame:
    """Bring every block of anchors together with every block of rows.

    ``answer(anchor, label, row, block, estimate, reach)`` yields result rows;
    ``row`` is the anchor's own row of ``anchors``.
    """
    parts = max(FEWEST_BLOCKS, -(-count_rows(rows) // ROWS_PER_BLOCK))
    teams = max(1, -(-count_rows(anchors) // ANCHORS_PER_BLOCK))
    columns = to_arrow_schema(StructType.fromDDL(schema))

    def compare(asked, table):
        import pyarrow as pa

        found: list[tuple] = []
        if len(asked) and len(table):
            block = _block(table)
            for at in range(0, len(asked), ANCHORS_PER_STEP):
                some = asked.slice(at, ANCHORS_PER_STEP).to_pylist()
                vectors = np.stack([np.frombuffer(row["values"], np.int32) for row in some])
                for row, vector, estimate, reach in zip(some, vectors, *intervals(vectors, block)):
                    found += answer(row, vector, block, estimate, reach)
        values = zip(*found) if found else [[] for _ in columns]
        return pa.Table.from_pydict(dict(zip(columns.names, map(list, values))), schema=columns)

    def spread(table: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(own_count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long")))))

    asked = spread(anchors, "team", teams, "part", parts).groupBy("team", "part")
    return asked.cogroup(spread(rows, "part", parts, "team", teams).groupBy("team", "part")).applyInArrow(compare, schema)


def _best(found: DataFrame, keys: list[str], score: str, tie: str, most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90)) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; rows that meet
    ``anchors`` are anchors.  An anchor's positives are its ``positives``
    highest-scoring other rows of the same label.  Its negatives for a positive
    are the ``negatives`` highest-scoring rows of other labels whose score lies
    within ``window`` percent of the positive's.  Ties go to the smaller id.

    A score is the inner product of the components times 256, rounded down and
    held within +-2**26.  Rows with a null id or label, a null vector, null or
    non-finite components, or another length than most take no part.  An id that
    repeats is asked once, and its rows are candidates each on its own.
    """
    ship_package(vectors.sparkSession)
    wrong = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~wrong)
    length = sound.agg(F.mode(F.size("embedding"))).first()[0]
    sound = sound.where(F.size("embedding") == (length or 0)).select(
        "vec_id", F.col("label").cast("long").alias("label"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
        F.col("embedding").cast("array<double>").alias("embedding"))
    rows = materialize(map_columns(sound, _encode_columns, "vec_id long, label long, anchor boolean, values binary, codes binary, lengths binary")
                       .withColumn("row", F.monotonically_increasing_id()), "codes")
    asked = rows.where("anchor").select("row", "vec_id", "label", "values").dropDuplicates(["vec_id"])

    def same_label(row: dict, vector: np.ndarray, block: Block, estimate: np.ndarray, reach: np.ndarray) -> list[tuple]:
        allowed = (block.labels == row["label"]) & (block.ids != row["vec_id"])
        best, scores = highest(vector, block, estimate, reach, allowed, positives)
        return [(row["vec_id"], i, s) for i, s in zip(block.ids[best].tolist(), scores.tolist())]

    def other_label(row: dict, vector: np.ndarray, block: Block, estimate: np.ndarray, reach: np.ndarray) -> list[tuple]:
        found, allowed = [], block.labels != row["label"]
        for positive in row["positives"]:
            best, scores = highest(vector, block, estimate, reach, allowed, negatives, positive["score"], window)
            found += [(row["vec_id"], positive["vec_id"], positive["score"], i, s) for i, s in zip(block.ids[best].tolist(), scores.tolist())]
        return found

    near = _best(_meet(asked, rows, same_label, "anchor_id long, vec_id long, score long"), ["anchor_id"], "score", "vec_id", positives)
    targets = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    hard = _meet(materialize(asked.join(targets, "vec_id"), "positives"), rows, other_label,
                 "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _best(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
