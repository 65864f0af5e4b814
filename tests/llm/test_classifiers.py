"""Held-out quality of the two classifiers, and their answers to odd texts."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tideline.llm import quality, queries, toxicity
from tideline.llm.hashing import stretches


@pytest.mark.parametrize("query,label,least", [(queries.quality_scores, "quality", 0.97), (queries.toxicity_scores, "toxic", 0.95)])
def test_held_out_documents_are_told_apart(spark, data_root, query, label, least):
    folder = os.path.join(data_root, "sf0.1")
    scored = query(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_odd_texts_have_scores(spark):
    texts = [(1, None), (2, ""), (3, " \n"), (4, "word"), (5, "é " * 100_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    for rows in (quality.score_quality(docs, quality.train_quality([], [])), toxicity.score_toxicity(docs, toxicity.train_toxicity([], []))):
        assert all(0 <= r.score <= 1 for r in rows.collect()) and rows.count() == len(texts)
    assert quality.keep_good(docs, quality.train_quality([], [])).count() == len(texts)


def test_offending_spans_are_code_points():
    bad, good = ["ä you zorp " + "fine words " * i for i in range(1, 40)], ["ä you kind " + "fine words " * i for i in range(1, 80)]
    varied = [f"{text} t{i} u{i} v{i} w{i} x{i} y{i} z{i}" * 3 for i, text in enumerate(bad + good)]
    model = toxicity.train_toxicity(varied, [1] * len(bad) + [0] * len(good))
    scores, spans = model.scan(["ä ZORP!", "ä kind"])
    assert spans == ["2:6", ""] and scores[0] > 0.7 > scores[1]


def test_tag_probabilities_equal_an_enumeration_of_all_taggings():
    texts, random = ["kind", "one two", "a b c d e f g h i"], np.random.default_rng(6)
    features = np.unique(np.concatenate([toxicity.token_features(part)[0].reshape(-1) for part in stretches(texts)]))
    model = toxicity.ToxicityModel(features, random.normal(0, 1, len(features)), -0.7, random.normal(0, 1, (2, 2)))
    for text in texts:
        part = next(iter(stretches([text])))
        evidence, totals = model.evidence(toxicity.token_features(part)[0]), np.zeros((2, text.count(" ") + 1))
        for tags in itertools.product((0, 1), repeat=len(evidence)):
            weight = np.exp(evidence @ tags + sum(model.links[a, b] for a, b in zip(tags, tags[1:])))
            totals[tags, np.arange(len(tags))] += weight
        assert np.allclose(model.tag(part)[0], totals[1] / totals.sum(axis=0))
    together = next(iter(stretches(texts)))
    assert np.allclose(model.tag(together)[0], np.concatenate([model.tag(next(iter(stretches([t]))))[0] for t in texts]))
