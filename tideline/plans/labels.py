"""Rater labels: one consensus polarity per post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rater_labels(labels: DataFrame) -> DataFrame:
    """Each rater's current label per message: the polarity of their latest
    row (ties by greatest polarity); raters whose latest row is a skip
    (null polarity) are left out.  Exported-twice rows count once."""
    rows = labels.select("message_id", "rater", "polarity", "rated_at").distinct()
    latest = rows.groupBy("message_id", "rater").agg(
        F.max_by("polarity", F.struct("rated_at", "polarity")).alias("polarity"))
    return latest.filter(F.col("polarity").isNotNull())


def label_consensus(labels: DataFrame) -> DataFrame:
    """Per message: votes, the majority polarity (null on a tie for most) and
    the share of raters choosing the most chosen polarity."""
    per_label = rater_labels(labels).groupBy("message_id", "polarity").agg(F.count(F.lit(1)).alias("n"))
    # At most one entry per polarity value, so the list per message is tiny.
    agg = per_label.groupBy("message_id").agg(
        F.sum("n").alias("votes"),
        F.sort_array(F.collect_list(F.struct("n", "polarity")), asc=False).alias("_c"))
    top, second = F.col("_c")[0], F.try_element_at(F.col("_c"), F.lit(2))
    tied = second.isNotNull() & (second["n"] == top["n"])
    return agg.select("message_id", "votes",
                      F.when(~tied, top["polarity"]).alias("label"),
                      (top["n"] / F.col("votes")).alias("agreement"))


# Reference statement (DuckDB SQL over the input tables, registered as views
# under their names) that states what ``label_consensus`` returns.
LABEL_CONSENSUS_SQL = """
WITH d AS (SELECT DISTINCT message_id, rater, polarity, rated_at FROM sentiment_labels),
latest AS (SELECT *, row_number() OVER (PARTITION BY message_id, rater
                                        ORDER BY rated_at DESC, polarity DESC NULLS LAST) AS rn FROM d),
votes AS (SELECT message_id, polarity, count(*) AS n FROM latest
          WHERE rn = 1 AND polarity IS NOT NULL GROUP BY ALL),
stats AS (SELECT *, sum(n) OVER (PARTITION BY message_id) AS votes,
                 max(n) OVER (PARTITION BY message_id) AS top FROM votes)
SELECT message_id, CAST(max(votes) AS BIGINT) AS votes,
       CASE WHEN count(*) FILTER (WHERE n = top) = 1 THEN max(polarity) FILTER (WHERE n = top) END AS label,
       max(top) / max(votes) AS agreement
FROM stats GROUP BY message_id
"""
