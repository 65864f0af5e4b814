"""Mix sources to target weights by fitting each source's word budget exactly.

A source whose target exceeds its size is taken whole as often as it fits.
The budget that remains is met by a subset of its documents: these are counted
by exact length, most of the budget is spread over all lengths in proportion,
and a bounded knapsack over the counts closes the gap to the word.  The
documents of each length are then picked by a seeded hash of their id.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.ranks import add_rank, unit
from tideline.llm.tables import count_rows, materialize, stratum
from tideline.session import ship_package

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
KNAPSACK_WORDS = 60_000
BROADCAST_LIMITS = 500_000
WORD = r"[^\x20\x09-\x0D]+"


def fit_lengths(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each length to take so that their lengths add up to the budget, or just under it.

    All lengths are positive.  The first pass takes the same share of every
    length, longest first, and leaves ``KNAPSACK_WORDS`` open.  The knapsack
    tracks the reachable sums of the documents left as the bits of one number.
    """
    total = sum(n * c for n, c in zip(lengths, counts))
    if budget >= total:
        return list(counts)
    share = max(0, budget - KNAPSACK_WORDS) / total
    taken, wanted, spent = [0] * len(lengths), 0.0, 0
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    for i in order:
        wanted += share * lengths[i] * counts[i]
        taken[i] = max(0, min(counts[i], math.floor((wanted - spent) / lengths[i])))
        spent += taken[i] * lengths[i]
    left = budget - spent
    mask, reach, steps = (1 << (left + 1)) - 1, 1, []
    for i in order:
        spare, bundle = counts[i] - taken[i], 1
        while spare and not reach >> left & 1:
            bundle = min(bundle, spare)
            if bundle * lengths[i] > left:
                break
            steps.append((i, bundle, reach))
            reach |= reach << bundle * lengths[i] & mask
            spare, bundle = spare - bundle, bundle * 2
    at = reach.bit_length() - 1
    for i, bundle, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += bundle
            at -= bundle * lengths[i]
    return taken


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of one row per source (stratum, source, source_size).

    Sources in code point order, null last, carry the weights in turn and
    share the words of all.  No target exceeds ``most`` times its source's
    size; what that frees is shared by weight among the others.  A source is
    at its limit exactly if, with all sources that reach theirs at a lower
    share already there, its own share reaches it too.
    """
    every = Window.partitionBy(F.lit(0))
    place = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last()))
    table = F.array(*[F.lit(w) for w in weights])
    before = every.orderBy("full_at", "stratum").rowsBetween(Window.unboundedPreceding, -1)

    def earlier(name: str) -> Column:
        return F.coalesce(F.sum(name).over(before), F.lit(0))

    capped = (sources.withColumn("weight", F.element_at(table, (place - 1) % len(weights) + 1))
              .withColumn("limit", F.col("source_size") * most)
              .withColumn("full_at", F.col("limit") / F.col("weight"))
              .withColumn("rest", F.sum("source_size").over(every) - earlier("limit"))
              .withColumn("rest_weight", F.sum("weight").over(every) - earlier("weight"))
              .withColumn("full", F.col("rest") / F.col("rest_weight") >= F.col("full_at")))
    open_words = F.sum("source_size").over(every) - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0)).over(every)
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(every)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.try_divide(open_words * F.col("weight"), open_weight))
    return capped.select("stratum", "source_size", target.cast("double").alias("target"))


def _quotas(pdf):
    """For one source: whole passes over it, and how many documents of each length to take once more."""
    import pandas as pd

    size, target = int(pdf["source_size"].iloc[0]), round(float(pdf["target"].iloc[0]))
    passes = target // size if size else 0
    extra = fit_lengths(pdf["size"].tolist(), pdf["documents"].tolist(), target - passes * size) if size else 0
    return pd.DataFrame({"stratum": pdf["stratum"], "size": pdf["size"], "documents": pdf["documents"],
                         "source_size": size, "target": pdf["target"], "passes": passes, "extra": extra})


def _rows(seed: int, drawn: list[Column], words: Column | None = None) -> list[Column]:
    """What the mix needs to know of a document: its size in words, its source and its place in the draw."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)) if words is None else words
    return [words.cast("long").alias("size"), F.col("source"), stratum(F.col("source")).alias("stratum"),
            F.xxhash64(F.lit(seed), *drawn).alias("draw")]


def _choose(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add to each row its source's ``source_size`` and ``target``, and how often it is taken.

    That is ``passes`` times, and once more if its ``rank`` is below
    ``extra``.  Ranks follow ``draw`` and then ``order``.
    """
    ship_package(rows.sparkSession)
    lengths = materialize(rows.groupBy("stratum", "source", "size").agg(F.count(F.lit(1)).alias("documents")), "lengths")
    sources = lengths.groupBy("stratum", "source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    targets = materialize(source_targets(sources), "targets")
    quotas = materialize(
        lengths.where("size > 0").join(targets, "stratum").groupBy("stratum").applyInPandas(
            _quotas, "stratum string, size long, documents long, source_size long, target double, passes long, extra long"),
        "quotas").drop("source_size", "target")
    placed = materialize(rows.drop("source").join(quotas, ["stratum", "size"], "left"), "mixture-places")
    # As many runs as rows in a run: neither ranking a run nor adding up the runs meets more than the root of a group.
    split = F.col("extra").between(1, F.col("documents") - 1)
    ranked = add_rank(placed.where(split), ["stratum", "size"], unit(F.col("draw")), [F.col(c) for c in ("draw", *order)],
                      F.ceil(F.sqrt("documents")))
    settled = placed.where(~F.coalesce(split, F.lit(False))).withColumn("rank", F.lit(0).cast("long"))
    return ranked.unionByName(settled).join(targets, "stratum")


def mix_sources(docs: DataFrame, seed: int = 0, words: Column | None = None) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken.

    ``size`` counts the words of the text (null: 0) and ``taken`` the words
    that the mix takes of it, its repeats counted.  Documents without words
    take no part and get 0.  Rows that repeat an id are separate documents.
    The same rows and seed give the same choice.
    """
    rows = materialize(docs.select("doc_id", *_rows(seed, [F.col("doc_id")], words)), "mixture-rows")
    times = F.coalesce(F.col("passes") + F.when(F.col("rank") < F.col("extra"), 1).otherwise(0), F.lit(0))
    return _choose(rows, ["doc_id"]).select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"))


def draw_mixture(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents that the mix takes, each as often as it is taken, with all their columns.

    Texts stay where they lie: of every source and length, the mix takes the
    documents up to some place in the draw, and only the table of these places
    goes to the texts.  Ids may be missing or repeated, and columns may have
    any names.
    """
    numbered = materialize(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"),
                                       *_rows(seed, [F.col("doc_id"), F.col("text")])), "numbered")
    chosen = _choose(numbered.drop("document"), ["row"])
    place = F.struct("draw", "row")
    limits = materialize(chosen.where("size > 0").groupBy("stratum", "size").agg(
        F.first("passes").alias("passes"), F.max(F.when(F.col("rank") < F.col("extra"), place)).alias("last")), "limits")
    limits = F.broadcast(limits) if count_rows(limits) <= BROADCAST_LIMITS else limits
    times = F.col("passes") + F.coalesce((place <= F.col("last")).cast("long"), F.lit(0))
    return (numbered.join(limits, ["stratum", "size"])
            .select("document", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select("document.*"))
