"""Near duplicates: groups of documents linked by the similarity of their word shingles.

Every document's shingle set gets a SuperMinHash signature, cut into bands.
Documents that share a band are candidates.  Candidates are compared in two
steps that together miss no link between documents sharing a band:

1. Each bucket's smallest document is compared with the rest of the bucket.
   The links found join most groups at once.
2. In buckets that still hold documents of several groups, documents of
   different groups are compared in blocks that hold about ``BLOCK_ROWS``
   documents and ``BLOCK_SHINGLES`` shingles at most, first by their parity
   sketches and then, where these leave a link possible, in full.  Only links
   leave a block, never its pairs.

A parity sketch deals a set's shingles into cells and holds whether each cell
has an odd number of them.  Every cell in which two sketches differ proves a
shingle that one of the sets lacks, so no link is ruled out by mistake.

Every link is confirmed on the full shingle sets.  Documents with the same
set are one node throughout, so copies are never paired.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.bloom import KeyFilter, drop_ids
from tideline.llm.components import connected_components
from tideline.llm.hashing import mix, scatter
from tideline.llm.shingles import shingle_sets, super_minhash
from tideline.llm.tables import map_columns, materialize

SLOTS = 127
BAND_SLOTS = 5
BANDS = SLOTS // BAND_SLOTS
BLOCK_ROWS = 512
BLOCK_SHINGLES = 200_000
PARITY_CELLS = 2048
DOCS_PER_STEP = 256

# Where two blocks of a bucket meet, and what is known there of each document.
PLACE = ("band", "key", "low", "high")
MEMBER = ("node", "group", "block", "n_shingles", "sketch")


def _signatures(columns: dict[str, list]) -> dict[str, list]:
    """Per document: set size, set fingerprint, band keys, and the same keys as bytes with the parity sketch behind them."""
    ids, texts = columns["doc_id"], columns["text"]
    sizes, prints, bands, sketches = [], [], [], []
    for at in range(0, len(ids), DOCS_PER_STEP):
        hashes, offsets = shingle_sets(texts[at: at + DOCS_PER_STEP])
        counts = np.diff(offsets)
        best = super_minhash(hashes, offsets, SLOTS)
        total = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(mix(hashes + scatter(3)), out=total[1:])
        sizes += counts.tolist()
        prints += mix(total[offsets[1:]] - total[offsets[:-1]]).view(np.int64).tolist()
        keys = best[:, : BANDS * BAND_SLOTS].reshape(-1, BANDS, BAND_SLOTS)
        order = np.arange(BAND_SLOTS, dtype=np.uint64) * scatter(5)
        banded = mix(mix(keys + order).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * scatter(7))
        bands += banded.view(np.int64).tolist()
        cells = np.repeat(np.arange(len(counts)), counts) * PARITY_CELLS + (hashes % np.uint64(PARITY_CELLS)).astype(np.int64)
        odd = np.bincount(cells, minlength=len(counts) * PARITY_CELLS).reshape(-1, PARITY_CELLS) & 1
        parity = np.packbits(odd.astype(bool), axis=1).view(np.uint64)
        sketches += [row.tobytes() for row in np.hstack((banded, parity))]
    return {"doc_id": ids, "n_shingles": sizes, "print": prints, "bands": bands, "sketch": sketches}


def _similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sets overlap in at least ``percent`` of their union."""
    small, large = sorted((len(left), len(right)))
    if 100 * small < percent * large:
        return False
    both = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * both >= percent * (small + large - both)


def _confirm(percent: int):
    """Keep the pairs whose full sets reach the similarity."""
    def confirm(columns: dict[str, list]) -> dict[str, list]:
        kept: dict[str, list] = {"node": [], "root": []}
        for at in range(0, len(columns["node"]), DOCS_PER_STEP):
            part = {name: values[at: at + DOCS_PER_STEP] for name, values in columns.items()}
            left, right = shingle_sets(part["text"]), shingle_sets(part["other_text"])
            for i, (a, b) in enumerate(zip(part["node"], part["root"])):
                if _similar(*(h[o[i]: o[i + 1]] for h, o in (left, right)), percent):
                    kept["node"].append(a)
                    kept["root"].append(b)
        return kept
    return confirm


def _possible_pairs(rows: list[dict], band: int, low: int, high: int, percent: int) -> list[tuple[int, int]]:
    """Row numbers of pairs from different groups whose sketches do not rule out a link.

    Rows of block ``low`` meet those of block ``high``.  A pair belongs to the
    first band that it shares and is passed over in the others.
    """
    node, group, block, size = (np.array([r[c] for r in rows]) for c in ("node", "group", "block", "n_shingles"))
    sketches = np.frombuffer(b"".join(r["sketch"] for r in rows), np.uint64).reshape(len(rows), -1)
    keys, parity = sketches[:, :BANDS], sketches[:, BANDS:]
    first, second = np.flatnonzero(block == low), np.flatnonzero(block == high)
    pairs: list[tuple[int, int]] = []
    for i in first:
        others = second[(group[second] != group[i]) & ((node[second] > node[i]) | (low != high))]
        apart = np.bitwise_count(parity[others] ^ parity[i]).sum(axis=1, dtype=np.int64)
        apart = np.maximum(apart, np.abs(size[others] - size[i]))
        others = others[(100 + percent) * apart <= (100 - percent) * (size[others] + size[i])]
        if len(others):
            pairs += [(int(i), int(j)) for j in others[(keys[others] == keys[i]).argmax(axis=1) == band]]
    return pairs


def _with_partner(percent: int):
    """The documents of each block that a comparison of full sets may link to another group."""
    def select(columns: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {name: [] for name in (*PLACE, *MEMBER)}
        for *place, rows in zip(*(columns[c] for c in (*PLACE, "members"))):
            pairs = _possible_pairs(rows, place[0], place[2], place[3], percent)
            for row in (rows[i] for i in sorted({i for pair in pairs for i in pair})):
                for name, value in zip(out, (*place, *(row[c] for c in MEMBER))):
                    out[name].append(value)
        return out
    return select


def _links_in_blocks(percent: int):
    """Confirmed links between groups; pairs that earlier links of the block already join are not compared."""
    def link(columns: dict[str, list]) -> dict[str, list]:
        found: dict[str, list] = {"node": [], "root": []}
        for band, low, high, rows in zip(*(columns[c] for c in ("band", "low", "high", "members"))):
            hashes, offsets = shingle_sets([r["text"] for r in rows])
            joined = {r["group"]: r["group"] for r in rows}

            def root(x: int) -> int:
                while joined[x] != x:
                    x = joined[x]
                return x

            for i, j in _possible_pairs(rows, band, low, high, percent):
                a, b = root(rows[i]["group"]), root(rows[j]["group"])
                if a != b and _similar(hashes[offsets[i]: offsets[i + 1]], hashes[offsets[j]: offsets[j + 1]], percent):
                    joined[max(a, b)] = min(a, b)
                    found["node"].append(rows[i]["node"])
                    found["root"].append(rows[j]["node"])
        return found
    return link


def near_copy_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when their shingle sets overlap in at least
    ``percent`` of their union.  ``component_id`` is the smallest id reachable
    over links, the document's own included, and the document with that id is
    the one kept.  Documents without words (null and empty texts too) are
    linked with nothing.  Rows that repeat an id count as one document.
    """
    sets = materialize(map_columns(
        docs.select("doc_id", "text"), _signatures,
        "doc_id long, n_shingles long, print long, bands array<long>, sketch binary"), "signatures")
    nodes = materialize(sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("print", "n_shingles").agg(
        F.min("doc_id").alias("node")), "shingle-sets")
    single = sets.join(nodes, [sets["doc_id"] == nodes["node"], sets["print"] == nodes["print"]], "left_semi")
    banded = single.select(F.col("doc_id").alias("node"), "n_shingles", F.posexplode("bands").alias("band", "key"))
    buckets = banded.groupBy("band", "key").agg(F.count(F.lit(1)).alias("rows"), F.min("node").alias("root"))
    members = materialize(banded.join(materialize(buckets.where("rows > 1"), "buckets"), ["band", "key"]), "members")

    candidates = members.select("node").distinct()
    texts = KeyFilter(candidates, "node").flag(docs.select(F.col("doc_id").alias("node"), "text"), "node", "candidate")
    texts = materialize(texts.where("candidate").drop("candidate").join(candidates, "node", "left_semi"), "candidate-texts")
    others = texts.select(F.col("node").alias("root"), F.col("text").alias("other_text"))

    stars = members.where("node <> root").select("node", "root").distinct()
    links = materialize(map_columns(stars.join(texts, "node").join(others, "root"), _confirm(percent), "node long, root long"), "links")
    groups = connected_components(links).withColumnRenamed("root", "group")
    grouped = members.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES))
    mixed = materialize(grouped.groupBy("band", "key").agg(
        blocks.alias("blocks"), F.min("group").alias("a"), F.max("group").alias("b"))
        .where("a < b").select("band", "key", "blocks"), "mixed-buckets")
    rows = (grouped.join(mixed, ["band", "key"])
            .join(single.select(F.col("doc_id").alias("node"), "sketch"), "node")
            .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    rows = rows.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    blocks = rows.groupBy(*PLACE).agg(F.collect_list(F.struct(*MEMBER)).alias("members"))
    promising = materialize(map_columns(
        blocks, _with_partner(percent), "band int, key long, low long, high long, node long, group long, block long, n_shingles long, sketch binary"),
        "promising")
    compared = promising.join(texts, "node").groupBy(*PLACE).agg(F.collect_list(F.struct(*MEMBER, "text")).alias("members"))
    more = materialize(map_columns(compared, _links_in_blocks(percent), "node long, root long"), "more-links")

    roots = connected_components(links.unionByName(more)).withColumnRenamed("root", "component_id")
    placed = nodes.join(roots, "node", "left").select(
        "print", "n_shingles", F.coalesce("component_id", "node").alias("component_id"))
    return (sets.select("doc_id", "n_shingles", "print")
            .join(materialize(placed, "set-components"), ["print", "n_shingles"], "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents with all their columns, one of each group of near copies: the one with the smallest id, null last.

    Documents without words are kept.  Ids may be missing or repeated: every
    row is a document of its own.
    """
    rows = materialize(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "numbered")
    groups = near_copy_groups(rows.select(F.col("row").alias("doc_id"), "document.text"), percent)
    members = materialize(groups.select(F.col("doc_id").alias("id"), "component_id").join(
        rows.select(F.col("row").alias("id"), "document.doc_id"), "id"), "near-copies")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "id")).alias("first"))
    dropped = members.select("id").join(first.select(F.col("first.id").alias("id")), "id", "left_anti")
    return drop_ids(rows, materialize(dropped, "dropped"), "row").select("document.*")
