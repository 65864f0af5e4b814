"""Part-of-speech tags for headlines, each word in view of its neighbours.

A hidden Markov model learns from headlines that an editor has tagged: which
tags follow two others, which tags a word takes, and which tags words with the
same ending take.  Viterbi decoding then finds the likeliest tags of a whole
headline.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.operators.features import words
from tideline.session import new_work_dir, ship_package
from tideline.sinks.tables import store_rows

TAGS = ("NOUN", "ADJ", "VERB", "ADV", "OTHER")
EDGE = len(TAGS)
FOLDS = 5
LONGEST_ENDING = 4
TRUST = 1.0


def _known() -> np.ndarray:
    return np.zeros(EDGE)


@dataclass
class TagModel:
    """Counts of tags per word and per ending, and of three tags in a row (``EDGE``: before the start, after the end)."""

    words: dict[str, np.ndarray] = field(default_factory=lambda: defaultdict(_known))
    endings: dict[str, np.ndarray] = field(default_factory=lambda: defaultdict(_known))
    runs: np.ndarray = field(default_factory=lambda: np.zeros((EDGE + 1,) * 3))

    def add_word(self, word: str, tag: int, count: int) -> None:
        self.words[word][tag] += count
        for size in range(LONGEST_ENDING + 1):
            self.endings[word[len(word) - min(size, len(word)):]][tag] += 1

    def tag_chances(self, word: str) -> np.ndarray:
        """Chance of every tag for a word by itself: its own counts, backed by those of ever shorter endings."""
        chance = np.full(EDGE, 1 / EDGE)
        for size in range(min(LONGEST_ENDING, len(word)) + 1):
            counts = self.endings.get(word[len(word) - size:])
            if counts is not None:
                chance = (counts + TRUST * chance) / (counts.sum() + TRUST)
        counts = self.words.get(word)
        return chance if counts is None else (counts + TRUST * chance) / (counts.sum() + TRUST)

    def links(self) -> np.ndarray:
        """Log chance of a tag after two others, backed by those after one and after none."""
        after_none = (self.runs.sum(axis=(0, 1)) + 1) / (self.runs.sum() + EDGE + 1)
        pairs = self.runs.sum(axis=0)
        after_one = (pairs + TRUST * after_none) / (pairs.sum(axis=1, keepdims=True) + TRUST)
        return np.log((self.runs + TRUST * after_one) / (self.runs.sum(axis=2, keepdims=True) + TRUST))

    def decode(self, headlines: list[list[str]]) -> list[list[str]]:
        """The likeliest tags of each headline; headlines of one length are decoded together."""
        links, result = self.links(), [[] for _ in headlines]
        usual = self.tag_chances("")
        cache: dict[str, np.ndarray] = {}
        by_length: dict[int, list[int]] = defaultdict(list)
        for i, headline in enumerate(headlines):
            by_length[len(headline)].append(i)
            for word in headline:
                if word not in cache:
                    cache[word] = np.log(self.tag_chances(word) / usual)
        for length, members in by_length.items():
            if not length:
                continue
            seen = np.array([[cache[word] for word in headlines[i]] for i in members])
            best = np.full((len(members), EDGE + 1, EDGE + 1), -np.inf)
            best[:, EDGE, EDGE] = 0
            back = []
            for place in range(length):
                options = best[:, :, :, None] + links[None, :, :, :EDGE]
                back.append(options.argmax(axis=1))
                best = np.full_like(best, -np.inf)
                best[:, :, :EDGE] = options.max(axis=1) + seen[:, None, place]
            best += links[:, :, EDGE]
            flat = best.reshape(len(members), -1).argmax(axis=1)
            before, tag = flat // (EDGE + 1), flat % (EDGE + 1)
            rows, tags = np.arange(len(members)), []
            for place in range(length - 1, -1, -1):
                tags.append(tag)
                before, tag = back[place][rows, before, tag], before
            for i, row in zip(members, np.stack(tags[::-1], axis=1)):
                result[i] = [TAGS[t] for t in row]
        return result


def learn_tags(tagged: DataFrame) -> list[TagModel]:
    """One model per fold that has not seen the fold's headlines, and a last one that has seen all.

    ``tagged`` has ``words``, ``tags`` and ``fold``.  What is counted grows with
    the words that editors have tagged, and only the counts are collected.
    """
    models = [TagModel() for _ in range(FOLDS + 1)]
    by_word = tagged.select("fold", F.inline(F.arrays_zip("words", "tags"))).where(F.col("tags").isin(*TAGS))
    for fold, word, tag, count in by_word.groupBy("fold", "words", "tags").count().collect():
        for number, model in enumerate(models):
            if number != fold:
                model.add_word(word, TAGS.index(tag), count)
    edge = F.lit("EDGE")
    padded = tagged.select("fold", F.concat(F.array(edge, edge), "tags", F.array(edge)).alias("tags"))
    runs = padded.select("fold", F.explode(F.transform(F.sequence(F.lit(0), F.size("tags") - 3), lambda i: F.slice("tags", i + 1, 3))).alias("run"))
    places = {tag: i for i, tag in enumerate((*TAGS, "EDGE"))}
    for fold, run, count in runs.groupBy("fold", "run").count().collect():
        if all(tag in places for tag in run):
            for number, model in enumerate(models):
                if number != fold:
                    model.runs[tuple(places[tag] for tag in run)] += count
    return models


def context_tagger(headlines: DataFrame) -> DataFrame:
    """headline_id, position, word, tag: every word of every headline.

    A tagged headline is decoded by a model that has not learned from it, nor
    from its copies under other ids.
    """
    spark = headlines.sparkSession
    ship_package(spark)
    found = words(F.col("text"))
    rows = headlines.where("text IS NOT NULL").select("headline_id", found.alias("words"), F.when(F.size("tags") == F.size(found), F.col("tags")).alias("tags"))
    rows = store_rows(rows.where("size(words) > 0").withColumn("fold", F.pmod(F.xxhash64("words"), F.lit(FOLDS)).cast("int")), new_work_dir(spark, "headline-words"))
    shared = spark.sparkContext.broadcast(learn_tags(rows.where("tags IS NOT NULL")))

    def tag(batches: Iterator) -> Iterator:
        import pandas as pd

        for batch in batches:
            for fold, part in batch.groupby("fold"):
                texts = [list(text) for text in part["words"]]
                yield pd.DataFrame({"headline_id": part["headline_id"].to_numpy(), "words": texts, "tags": shared.value[fold].decode(texts)})

    tagged = rows.select("headline_id", "words", "fold").mapInPandas(tag, "headline_id long, words array<string>, tags array<string>")
    return tagged.select("headline_id", F.posexplode(F.arrays_zip("words", "tags")).alias("position", "both")).select(
        "headline_id", "position", F.col("both.words").alias("word"), F.col("both.tags").alias("tag"))
