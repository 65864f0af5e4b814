"""Connected groups in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.session import new_work_dir
from tideline.sinks.tables import store_rows


def connected_groups(links: DataFrame) -> DataFrame:
    """One row per linked node: node, component (the smallest node reachable from it).

    ``links`` has the columns ``a`` and ``b``, each link in any direction.  In
    every round a node takes the smallest label among its neighbours, and then
    that label's own label, which doubles the distance labels travel.  Rounds
    are stored, so a lost task repeats one round only.
    """
    spark = links.sparkSession
    both = store_rows(links.select("a", "b").union(links.select("b", "a")).distinct(), new_work_dir(spark, "links"))
    labels = store_rows(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")),
                        new_work_dir(spark, "labels"))
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near")))
        met = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("met"))
        ahead = labels.select(F.col("node").alias("step"), F.col("component").alias("further"))
        moved = store_rows(met.join(ahead, F.col("met") == F.col("step")).select("node", "old", F.col("further").alias("component")),
                           new_work_dir(spark, "labels"))
        labels = moved.drop("old")
        if moved.where("component <> old").isEmpty():
            return labels
