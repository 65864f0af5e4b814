"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.tables import map_columns, materialize


def _forest(columns: dict[str, list]) -> dict[str, list]:
    """Union-find over one batch of links: each node once, with the smallest node of its tree."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    for a, b in zip(columns["node"], columns["root"]):
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    links = [(x, r) for x in parent if (r := root(x)) != x]
    return {"node": [x for x, _ in links], "root": [r for _, r in links]}


def connected_components(links: DataFrame) -> DataFrame:
    """node, root: every linked node but the smallest of its component, with that smallest node.

    ``links`` has two columns of 64-bit ids, ``node`` and ``root``, in any
    order, repeats allowed.  Each round first shrinks the links by union-find
    within Arrow batches.  Then every node's smallest neighbour takes over its
    other neighbours, and every node moves on to its neighbour's smallest
    neighbour.  The rounds end when each node has one link and no link leads
    to a node that has one itself.
    """
    schema = "node long, root long"
    while True:
        table = materialize(map_columns(links.select("node", "root"), _forest, schema), "links")
        least = materialize(table.groupBy("node").agg(F.min("root").alias("least"), F.max("root").alias("most")), "least")
        moved = least.select(F.col("node").alias("root"), F.col("least").alias("next"))
        open_links = least.where("least < most").select("node").limit(1).unionByName(
            least.join(moved, least["least"] == moved["root"], "left_semi").select("node").limit(1))
        if not open_links.take(1):
            return least.select("node", F.col("least").alias("root"))
        stars = table.join(least.where("least < most"), "node").where("root <> least").select(
            F.col("root").alias("node"), F.col("least").alias("root")).unionByName(
            least.select("node", F.col("least").alias("root")))
        links = stars.join(moved, "root", "left").select(
            "node", F.coalesce("next", "root").alias("root")).unionByName(
            moved.select(F.col("root").alias("node"), F.col("next").alias("root"))).where("node <> root").distinct()
