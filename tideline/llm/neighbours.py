"""Approximate nearest neighbours by inner product, from one navigable graph per shard.

Vectors are dealt to shards by a hash of their id.  Each shard builds a
hierarchical navigable small-world graph over its distinct vectors; equal
vectors share a node that lists their smallest ids.  The index is a table with
a row per node: its vector, its ids, and its neighbours on all levels as one
flat array.  A query runs through the graphs of all shards, and the best of
the shards' answers are its result.

A wider search finds more of the true neighbours, and a larger shard hides more
of them.  ``SEARCH_BEAM`` finds over 0.9 of them in a shard of
``SHARD_VECTORS`` random vectors of uneven length, which are harder to search
than embeddings.  Such a shard takes about 25 MB in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideline.llm.tables import count_rows, materialize
from tideline.session import ship_package

SHARDS = 12
SHARD_VECTORS = 6_000
LINKS = 16
LEVEL_FACTOR = 16
BUILD_BEAM = 48
SEARCH_BEAM = 256
EXPAND = 4
BATCH = 256

INDEX_SCHEMA = "shard int, node int, vector array<float>, ids array<long>, neighbours array<int>"


def usable(vector: Column) -> Column:
    """True for vectors without null and non-finite components that are not zero throughout."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~wrong & F.exists(vector, lambda x: x != 0), F.lit(False))


def level_sizes(nodes: int) -> list[int]:
    """Nodes on each level: level ``n`` holds the first ``sizes[n]`` nodes."""
    sizes = [nodes]
    while sizes[-1] > 4 * LEVEL_FACTOR:
        sizes.append(sizes[-1] // LEVEL_FACTOR)
    return sizes


class Graph:
    """Distinct vectors of one shard, lifted onto a sphere so that close means a large inner product."""

    def __init__(self, vectors: np.ndarray, neighbours: list[np.ndarray] | None = None) -> None:
        self.vectors = vectors
        squares = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
        lift = np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))
        self.points = np.concatenate((vectors, lift[:, None]), axis=1).astype(np.float32)
        self.sizes = level_sizes(len(vectors))
        self.neighbours = neighbours or []

    def build(self) -> "Graph":
        """Link the levels one by one, from the top; nodes join a level in batches."""
        self.neighbours = [np.full((n, LINKS * (2 if level == 0 else 1)), -1, np.int32) for level, n in enumerate(self.sizes)]
        for level in reversed(range(len(self.sizes))):
            done = 0
            while done < self.sizes[level]:
                batch = np.arange(done, min(self.sizes[level], done + BATCH))
                self._join(level, batch)
                done = int(batch[-1]) + 1
        return self

    def _join(self, level: int, batch: np.ndarray) -> None:
        """Choose the batch's neighbours among earlier nodes and the batch itself, and link them back."""
        points, table = self.points[batch], self.neighbours[level]
        close = points @ points.T
        np.fill_diagonal(close, -np.inf)
        within = np.argsort(-close, axis=1)[:, : min(LINKS, len(batch) - 1)]
        options, sims = batch[within], np.take_along_axis(close, within, axis=1)
        if batch[0]:
            entry = self._enter(points, level)
            entry = np.where(entry < batch[0], entry, 0)  # nodes of the level above may not have joined this one yet
            found, scores = self._beam(points, entry, level, BUILD_BEAM, int(batch[0]))
            options, sims = np.concatenate((options, found), axis=1), np.concatenate((sims, scores), axis=1)
        table[batch] = self._spread(batch, options, sims, table.shape[1])
        back, front = np.repeat(batch, table.shape[1]), table[batch].reshape(-1)
        back, front = back[front >= 0], front[front >= 0]
        order = np.argsort(front, kind="stable")
        back, front = back[order], front[order]
        nodes, first, counts = np.unique(front, return_index=True, return_counts=True)
        if not len(nodes):
            return
        place = np.arange(len(front)) - np.repeat(first, counts)
        new = np.full((len(nodes), int(counts.max())), -1, np.int64)
        new[np.repeat(np.arange(len(nodes)), counts), place] = back
        for low in range(0, len(nodes), BATCH):
            part = nodes[low: low + BATCH]
            options = np.concatenate((table[part], new[low: low + BATCH]), axis=1)
            options = np.where((options == np.roll(np.sort(options, axis=1), 1, axis=1)) & (options < 0), -1, options)
            sims = np.einsum("ij,ikj->ik", self.points[part], self.points[options])
            table[part] = self._spread(part, options, np.where(options < 0, -np.inf, sims), table.shape[1])

    def _spread(self, nodes: np.ndarray, options: np.ndarray, sims: np.ndarray, links: int) -> np.ndarray:
        """Up to ``links`` options for each node, nearest first, those closer to an earlier choice only as a filler.

        This keeps links between clusters, which the nearest nodes alone would crowd out.
        """
        order = np.argsort(-sims, axis=1, kind="stable")[:, : 2 * links]
        options, sims = np.take_along_axis(options, order, axis=1), np.take_along_axis(sims, order, axis=1)
        points = self.points[options]
        mutual = points @ points.transpose(0, 2, 1)
        same = options[:, :, None] == options[:, None, :]
        valid = np.isfinite(sims) & ~(same & np.tri(options.shape[1], k=-1, dtype=bool)).any(axis=2)
        chosen = np.zeros(options.shape, bool)
        for at in range(options.shape[1]):
            shadowed = (chosen & (mutual[:, at] > sims[:, at, None])).any(axis=1)
            chosen[:, at] = valid[:, at] & ~shadowed
        rank = np.argsort(np.where(chosen, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :links]
        picked = np.where(np.take_along_axis(valid, rank, axis=1), np.take_along_axis(options, rank, axis=1), -1)
        return np.pad(picked, ((0, 0), (0, links - picked.shape[1])), constant_values=-1)

    def _enter(self, points: np.ndarray, level: int) -> np.ndarray:
        """The nearest node found on the levels above, from the top down."""
        entry = np.zeros((len(points), 1), np.int64)
        for above in reversed(range(level + 1, len(self.sizes))):
            entry = self._beam(points, entry, above, EXPAND, self.sizes[above])[0][:, :1]
        return entry

    def _beam(self, points: np.ndarray, entry: np.ndarray, level: int, width: int, nodes: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search for all points at once: the ``width`` nearest nodes met, nearest first (-inf: none).

        A wide search meets a large part of a shard, so one matrix product of
        the points and all nodes is cheaper than gathering the vectors of the
        nodes met at each step.
        """
        table, rows = self.neighbours[level], np.arange(len(points))[:, None]
        closeness = points @ self.points[:nodes].T
        ids = np.concatenate((entry, np.zeros((len(points), width - 1), np.int64)), axis=1)
        sims = np.full(ids.shape, -np.inf, np.float32)
        sims[:, :1] = closeness[rows, entry]
        seen = np.zeros((len(points), nodes), bool)
        seen[rows, entry] = True
        open_ = np.isfinite(sims)
        while open_.any():
            rank = np.argsort(~open_, axis=1, kind="stable")[:, :EXPAND]
            real = np.take_along_axis(open_, rank, axis=1)
            np.put_along_axis(open_, rank, False, axis=1)
            near = np.where(real[:, :, None], table[np.take_along_axis(ids, rank, axis=1)], -1).reshape(len(points), -1)
            fresh = (near >= 0) & ~seen[rows, near]
            near = np.where(fresh, near, 0)
            scores = closeness[rows, near]
            scores = np.where(fresh & (scores > sims[:, -1:]), scores, -np.inf)
            order = np.argsort(near, axis=1, kind="stable")
            in_order = np.take_along_axis(np.where(fresh, near, -1 - np.arange(near.shape[1])), order, axis=1)
            repeat = np.zeros(near.shape, bool)
            np.put_along_axis(repeat, order[:, 1:], in_order[:, 1:] == in_order[:, :-1], axis=1)
            scores[repeat] = -np.inf
            seen[rows, near] |= fresh
            ids, sims = np.concatenate((ids, near), axis=1), np.concatenate((sims, scores), axis=1)
            open_ = np.concatenate((open_, np.isfinite(scores)), axis=1)
            best = np.argsort(-sims, axis=1, kind="stable")[:, :width] + rows * sims.shape[1]
            ids, sims, open_ = ids.take(best), sims.take(best), open_.take(best)
        return ids, sims

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Nodes nearest to each query by inner product, and which of them are real."""
        points = np.concatenate((queries, np.zeros((len(queries), 1), np.float32)), axis=1)
        ids, sims = self._beam(points, self._enter(points, 0), 0, width, len(self.vectors))
        return ids, np.isfinite(sims)


def _index_shard(shard: int, ids: np.ndarray, vectors: np.ndarray, most_ids: int) -> dict[str, list]:
    distinct, node = np.unique(vectors, axis=0, return_inverse=True)
    shuffled = np.random.default_rng(shard).permutation(len(distinct))
    distinct, node = distinct[shuffled], np.argsort(shuffled)[node.reshape(-1)]
    order = np.lexsort((ids, node))
    members = np.split(ids[order], np.flatnonzero(np.diff(node[order])) + 1)
    graph = Graph(distinct).build()
    flat = [np.concatenate([t[i] for t, n in zip(graph.neighbours, graph.sizes) if i < n]) for i in range(len(distinct))]
    return {"shard": [shard] * len(distinct), "node": list(range(len(distinct))), "vector": list(distinct),
            "ids": [m[:most_ids] for m in members], "neighbours": flat}


def build_index(vectors: DataFrame, most_copies: int, shards: int | None = None) -> DataFrame:
    """The index of a table of ``vec_id`` and ``embedding``, all usable and of one length.

    A node lists the ``most_copies`` smallest ids of its vector: searches for
    fewer neighbours than that never need more.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    shards = shards or max(SHARDS, -(-count_rows(vectors) // SHARD_VECTORS))
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def index(table):
        import pyarrow as pa

        columns = table.combine_chunks()
        data = np.array(columns["embedding"].combine_chunks().flatten(), np.float32).reshape(len(table), -1)
        return pa.Table.from_pydict(_index_shard(table["shard"][0].as_py(), np.array(table["vec_id"]), data, most_copies),
                                    schema=schema)

    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    return materialize(dealt.select("shard", "vec_id", "embedding").groupBy("shard").applyInArrow(index, INDEX_SCHEMA), "graphs")


def _load(rows: list[dict]) -> tuple[Graph, list[np.ndarray]]:
    vectors = np.array([r["vector"] for r in rows], np.float32)
    graph = Graph(vectors)
    flat, at = [np.array(r["neighbours"], np.int32) for r in rows], 0
    for level, size in enumerate(graph.sizes):
        links = LINKS * (2 if level == 0 else 1)
        graph.neighbours.append(np.stack([f[at: at + links] for f in flat[:size]]))
        at += links
    return graph, [np.array(r["ids"]) for r in rows]


def _answer(graph: Graph, ids: list[np.ndarray], queries: list[dict], k: int) -> dict[str, list]:
    vectors = np.array([q["vector"] for q in queries], np.float32)
    nodes, real = graph.search(vectors, SEARCH_BEAM)
    scores = (vectors.astype(np.float64)[:, None, :] * graph.vectors[nodes].astype(np.float64)).sum(axis=2)
    out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    scores = np.where(real, scores, -np.inf)
    order = np.argsort(-scores, axis=1)
    nodes, scores = np.take_along_axis(nodes, order, axis=1), np.take_along_axis(scores, order, axis=1)
    for query, row, score in zip(queries, nodes.tolist(), scores.tolist()):
        pairs: list[tuple[float, int]] = []
        for node, s in zip(row, score):
            if s == -np.inf or len(pairs) > k and -s > pairs[-1][0]:
                break
            pairs += [(-s, int(i)) for i in ids[node] if i != query["query_id"]]
        pairs = sorted(pairs)[:k]
        out["query_id"] += [query["query_id"]] * len(pairs)
        out["vec_id"] += [i for _, i in pairs]
        out["score"] += [-s for s, _ in pairs]
    return out


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` nearest rows found for every row that meets ``queries``.

    Nearness is the inner product in double precision, ties go to the smaller
    ``vec_id``, and a row is not its own neighbour.  Null vectors, zero
    vectors, vectors with null or non-finite components, and vectors of
    another length than most take no part.  Rows must have unique ids.
    """
    spark = vectors.sparkSession
    sound = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    length = sound.agg(F.mode(F.size("embedding"))).first()[0]
    sound = materialize(sound.where(F.size("embedding") == (length or 0)).withColumn(
        "embedding", F.col("embedding").cast("array<float>")), "vectors")
    index = build_index(sound, k + 1)
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    empty = F.lit(None)
    asked = sound.where(queries).select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), empty.cast("int").alias("node"),
        F.col("embedding").alias("vector"), empty.cast("array<long>").alias("ids"),
        empty.cast("array<int>").alias("neighbours"), F.col("vec_id").alias("query_id"))
    schema = "query_id long, vec_id long, score double"
    columns = to_arrow_schema(StructType.fromDDL(schema))

    def search(batches: Iterator) -> Iterator:
        """Each shard's nodes come first, then its queries, which pass through batch by batch."""
        import pyarrow as pa

        shard, nodes, graph = None, [], None
        for batch in batches:
            waiting = []
            for row in [*batch.to_pylist(), None]:
                if waiting and (row is None or row["node"] is not None or row["shard"] != shard or len(waiting) == BATCH):
                    if graph is None and nodes:
                        graph, nodes = _load(nodes), []
                    if graph:
                        yield pa.RecordBatch.from_pydict(_answer(*graph, waiting, k), schema=columns)
                    waiting = []
                if row is None:
                    continue
                if row["shard"] != shard:
                    shard, nodes, graph = row["shard"], [], None
                (waiting if row["node"] is None else nodes).append(row)

    dealt = (index.withColumn("query_id", empty.cast("long")).unionByName(asked)
             .repartition(2 * shards, "shard").sortWithinPartitions("shard", F.col("node").asc_nulls_last(), "query_id"))
    found = dealt.mapInArrow(search, schema)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
