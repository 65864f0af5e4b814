"""A manifest of a corpus that proves every document with a few hashes.

Each source's documents are the leaves of a hash tree, and the sources' tree
tops are the leaves of one more tree, whose top stands for the whole corpus.
A parent is the hash of up to ``FANOUT`` consecutive children, which
conditional aggregates spread into one column each.  Going back down, a child's
siblings are its parent's columns without its own, so a document's proof grows
by one pair of columns per level and no level is larger than the leaves.

Whoever holds a document and its proof can compute the top again.  If it
differs from the manifest's, the document is not the one that was recorded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.tables import count_rows, materialize, shared_size, stratum

FANOUT = 3
ROWS_PER_RUN = 500_000
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts joined together, in lowercase hex; null parts are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf_hash(*fields: Column) -> Column:
    """Hash of a row: every field with its length in bytes before it, or ``-`` where it is null."""
    texts = [field.cast("string") for field in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def fold(leaf: Column, path: Column) -> Column:
    """The top of the tree, from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def proof_hash(path: Column) -> Column:
    """One hash for all siblings of a path, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""))


def _place(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number each tree's rows from 0 in the given order (``at``) and add their count (``nodes``).

    The table is range-partitioned by tree and order, so a large tree is spread
    over many tasks, and only the row counts of the tasks are summed up.
    """
    runs = shared_size(rows.sparkSession, count_rows(rows), ROWS_PER_RUN)
    lined = materialize(rows.repartitionByRange(runs, "tree", *order).sortWithinPartitions("tree", *order)
                        .withColumn("place", F.monotonically_increasing_id()), "leaves")
    run = F.shiftright("place", 33).alias("run")
    runs = lined.groupBy("tree", run).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select("tree", "run", F.sum("rows").over(tree).alias("nodes"),
                          (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return (lined.withColumn("run", run).join(offsets, ["tree", "run"])
            .withColumn("at", F.col("place") + F.col("shift")).drop("run", "shift", "place"))


class Forest:
    """Hash trees over the rows of a table: one for each value of ``tree``.

    ``rows`` has the columns ``tree`` (never null), ``hash`` and ``item``, a
    struct that stays with the leaf.  ``tops`` holds each tree's ``hash``; the
    top of a tree with a single leaf is that leaf.
    """

    def __init__(self, rows: DataFrame, order: list[str]) -> None:
        self.leaves = _place(rows, order)
        most = self.leaves.agg(F.max("nodes")).first()[0] or 0
        nodes, self.levels = self.leaves.withColumn("child", F.struct("hash", "item")), []
        tops = [nodes.where("nodes = 1").select("tree", "hash", F.lit(0).alias("height"))]
        while most > 1:
            slots = [F.max(F.when(F.col("at") % FANOUT == i, F.col("child"))).alias(f"slot{i}") for i in range(FANOUT)]
            parents = (nodes.where("nodes > 1")
                       .groupBy("tree", F.floor(F.col("at") / FANOUT).alias("at"), F.ceil(F.col("nodes") / FANOUT).alias("nodes"))
                       .agg(*slots).withColumn("hash", digest(*(F.col(f"slot{i}.hash") for i in range(FANOUT)))))
            self.levels.append(materialize(parents, "level"))
            nodes = self.levels[-1].select("tree", "at", "nodes", "hash", F.struct("hash").alias("child"))
            tops.append(nodes.where("nodes = 1").select("tree", "hash", F.lit(len(self.levels)).alias("height")))
            most = -(-most // FANOUT)
        self.tops = materialize(reduce(DataFrame.unionByName, tops), "tops")

    def paths(self, above: DataFrame) -> DataFrame:
        """Every leaf's ``hash``, ``item`` and ``path`` of siblings, and the other columns of ``above``.

        ``above`` has a row per tree, whose ``path`` goes on from the tree's top.
        """
        carried = [c for c in above.columns if c != "tree"]
        starts = self.tops.select("tree", "height").join(above, "tree").withColumn("at", F.lit(0).cast("long"))
        reached = None
        for height in range(len(self.levels), 0, -1):
            here = starts.where(F.col("height") == height).select("tree", "at", *carried)
            here = here if reached is None else here.unionByName(reached.select("tree", "at", *carried))
            hashes = [F.col(f"slot{i}.hash") for i in range(FANOUT)]
            children = F.array(*(F.struct(
                (F.col("at") * FANOUT + i).alias("at"), F.col(f"slot{i}").alias("node"),
                F.concat_ws("", *hashes[:i]).alias("before"), F.concat_ws("", *hashes[i + 1:]).alias("after"))
                for i in range(FANOUT)))
            met = self.levels[height - 1].drop("hash", "nodes").join(here, ["tree", "at"])
            reached = (met.select("tree", *carried, F.explode(F.filter(children, lambda c: c["node"].isNotNull())).alias("child"))
                       .withColumn("path", F.concat(F.array(F.struct("child.before", "child.after")), "path"))
                       .select("tree", "child.at", "child.node", *carried))
            reached = reached if height == 1 else materialize(reached, "paths")
        alone = self.leaves.where("nodes = 1").select("tree", "hash", "item").join(above, "tree")
        if reached is None:
            return alone
        return reached.select("tree", "node.hash", "node.item", *carried).unionByName(alone)


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = DOCUMENT_FIELDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: doc_id, source, leaf, subroot, root, path, and the columns named in ``keep``.

    A source's leaves are in the order of their ids (null first, then by
    hash), and sources in the order of their names in UTF-8 (null first).
    Rows with equal ids are leaves of their own, in the order of their hashes.
    A null field differs from an empty one.  An empty table has an empty
    manifest.  The same rows give the same hashes whatever their order.
    """
    leaves = docs.select(stratum(F.col("source")).alias("tree"), F.col("doc_id").alias("id"), leaf_hash(*map(F.col, fields)).alias("hash"),
                         F.struct("doc_id", "source", *keep).alias("item"))
    documents = Forest(leaves, ["id", "hash"])
    sources = Forest(documents.tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash", F.struct("tree").alias("item")), ["name"])
    top = sources.tops.select("tree", F.col("hash").alias("root"), F.array().cast(PATH).alias("path"))
    tops = sources.paths(top).select("item.tree", F.col("hash").alias("subroot"), "root", "path")
    return documents.paths(tops).select("item.*", F.col("hash").alias("leaf"), "subroot", "root", "path")


def verify(manifest: DataFrame, leaf: Column) -> DataFrame:
    """Add ``folded_root``, computed from the given leaf hash and the recorded path, and ``verified``: it is the root."""
    return manifest.withColumn("folded_root", fold(leaf, F.col("path"))).withColumn("verified", F.col("folded_root") == F.col("root"))


def verify_copy(manifest: DataFrame, copy: DataFrame, fields: tuple[str, ...] = DOCUMENT_FIELDS) -> DataFrame:
    """Check a received copy of the corpus: doc_id and verified for every document of the manifest.

    Documents are matched by unique ids.  One that the copy lacks is not verified.
    """
    received = copy.select("doc_id", leaf_hash(*map(F.col, fields)).alias("received"))
    checked = verify(manifest.join(received, "doc_id", "left"), F.col("received"))
    return checked.select("doc_id", (F.col("received").isNotNull() & F.col("verified")).alias("verified"))
