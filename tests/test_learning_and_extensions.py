"""Held-out quality of the learned jobs, and the user-code extension points."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tideline.operators.udf import apply_per_window_group, flat_map_rows
from tideline.plans import extensions, labels, learning, readings
from tideline.sources import read_table
from tideline.sinks import logs


def test_language_identification_held_out_accuracy(spark, sf001):
    out = learning.language_identification(read_table(spark, sf001, "posts"))
    labelled = out.filter("declared is not null")
    acc = labelled.agg(F.avg((F.col("declared") == F.col("predicted")).cast("double"))).first()[0]
    assert acc >= 0.9
    assert {r.predicted for r in out.select("predicted").distinct().collect()} <= set(learning.LANGUAGES)


def test_sentiment_model_beats_the_majority_class(spark, sf001):
    posts, lab, lex = (read_table(spark, sf001, n) for n in ("posts", "sentiment_labels", "lexicon"))
    out = learning.sentiment_model(posts, lab, lex)
    cons = labels.label_consensus(lab).filter("label is not null").join(out, "message_id")
    acc = cons.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    majority = cons.groupBy("label").count().agg(F.max("count")).first()[0] / cons.count()
    assert acc >= majority + 0.10
    assert {r.predicted for r in out.select("predicted").distinct().collect()} <= {-1, 0, 1}


def test_unknown_word_tagger_learns_lexicon_endings(spark, sf001):
    lex = read_table(spark, sf001, "lexicon")
    train = lex.filter(F.pmod(F.xxhash64("word"), F.lit(5)) != 0)
    held = (lex.filter(F.pmod(F.xxhash64("word"), F.lit(5)) == 0).filter(F.col("tag").isin("NOUN", "ADJ"))
            .select("word", F.col("tag").alias("true_tag")))
    # Posts made of the held-out words only, so every one of them is unknown to the training lexicon.
    text = " ".join(r.word for r in held.collect())
    posts = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 1, '{"text":"%s","lang":"en"}' % text)],
                                  "message_id long, publish_time timestamp, author_id long, payload string")
    tagged = learning.unknown_word_tagger(posts, train).join(held, F.col("token") == F.col("word"))
    acc = tagged.agg(F.avg((F.col("tag") == F.col("true_tag")).cast("double"))).first()[0]
    assert acc >= 0.8


def test_polarity_propagation_keeps_lexicon_scores_in_range(spark, sf001):
    posts, lex = read_table(spark, sf001, "posts"), read_table(spark, sf001, "lexicon")
    out = learning.lexicon_polarity_propagation(spark, posts, lex, tolerance=0.02)
    fixed = {r.word: r.score for r in lex.filter("score is not null").collect()}
    for r in out.collect():
        if r.source == "lexicon":
            assert r.score == fixed[r.word]
        elif r.score is not None:
            assert -1.0 <= r.score <= 1.0


def test_polarity_settles_on_a_small_graph(spark):
    import json

    # Made-up posts.  "harbor" shares one post with "good" (1.0) and one with "pier"; "pier" one with "bad" (-0.5).
    # At rest harbor = (mean(1, h) + mean(h, p)) / 2 and pier = (mean(h, p) + mean(p, -0.5)) / 2: h = 1/2, p = 0.
    texts = ["good harbor", "harbor pier", "pier bad"]
    posts = spark.createDataFrame([(i, json.dumps({"text": t, "lang": "en"})) for i, t in enumerate(texts)],
                                  "message_id long, payload string").selectExpr(
        "message_id", "timestamp'2026-03-02 00:00:00' AS publish_time", "1L AS author_id", "payload")
    lex = spark.createDataFrame([("good", "ADJ", 1.0), ("bad", "ADJ", -0.5)], "word string, tag string, score double")
    out = {r.word: r.score for r in learning.lexicon_polarity_propagation(spark, posts, lex, tolerance=1e-5).collect()}
    assert abs(out["harbor"] - 0.5) < 1e-3 and abs(out["pier"] - 0.0) < 1e-3
    with pytest.raises(RuntimeError):
        learning.lexicon_polarity_propagation(spark, posts, lex, tolerance=1e-9, most_rounds=2)


def test_a_round_of_scores_leaves_the_word_post_table_in_place(spark):
    # Post 1 has lexicon scores 1.0 and 0.0, post 2 has none; "pier" is in both, "quay" only in post 2.
    unscored = spark.createDataFrame([(1, "pier", 1.0, 2), (2, "pier", 0.0, 0), (2, "quay", 0.0, 0)],
                                     "message_id long, word string, fixed_sum double, fixed_count long")
    many = spark.range(100_000).selectExpr("concat('w', id) AS word", "0.0D AS score")
    first = learning.spread_scores(unscored, many.limit(0))
    assert [tuple(r) for r in first.collect()] == [("pier", 0.5, None)]
    second = {r.word: (r.score, r.old) for r in learning.spread_scores(unscored, first).collect()}
    assert second == {"pier": (0.5, 0.5), "quay": (0.5, None)}
    # However small Spark takes it to be, the larger table is never broadcast.
    plan = learning.spread_scores(unscored, many)._jdf.queryExecution().executedPlan().toString()
    assert "LeftOuter" in plan and "BuildLeft" not in plan


def test_flat_map_rows_emits_zero_one_or_many(spark):
    df = spark.createDataFrame([(1, "a b c"), (2, ""), (3, "x")], "id long, text string")
    out = flat_map_rows(df, lambda row: ((row["id"], w) for w in row["text"].split()), "id long, word string")
    built_in = df.select("id", F.explode(F.split("text", " ")).alias("word")).filter("word != ''")
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in built_in.collect())


def test_window_group_function_equals_built_in_statistics(spark, sf001):
    lines = read_table(spark, sf001, "reading_lines")
    rows = readings.measurements(lines).filter(F.col("event_time").isNotNull())
    schema = "category int, window_start timestamp, n long, total double"

    def stats(key, start, end, pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"category": [key], "window_start": [start], "n": [len(pdf)],
                             "total": [pdf["point"].sum()]})

    got = apply_per_window_group(rows.filter("category <= 2"), "category", "event_time", 5, stats, schema)
    want = readings.window_category_stats(lines).filter("category <= 2")
    a = {(r.category, r.window_start): r.n for r in got.collect()}
    b = {(r.category, r.window_start): r["count"] for r in want.collect()}
    assert a == b


def test_float32_reducer_matches_hand_computed_values(spark):
    t = dt.datetime(2024, 1, 1)
    lines = ["1,0.1,Hello", "2,0.9,World", "2,0.2,World", "2,0.2,World", "2,-0.9,World", "1,-0.1,World",
             "1,0.3,World", "1,-0.1,World", "1,0.7,World"]
    df = spark.createDataFrame([(i, t, l) for i, l in enumerate(lines)], "line_no long, event_time timestamp, line string")
    got = {r.category: r for r in extensions.custom_window_reducer(df).collect()}
    assert got[1]["count"] == 5 and abs(got[1]["sum"] - 0.9) < 1e-6
    assert abs(got[2]["sum"] - 0.4000001) < 1e-6 and abs(got[2]["avg"] - 0.100000024) < 1e-6


def test_log_lines(spark):
    t = dt.datetime(2024, 1, 1)
    stats = spark.createDataFrame([(t, t + dt.timedelta(seconds=5), 1, 5, 0.9, 0.18)],
                                  "window_start timestamp, window_end timestamp, category int, count long, "
                                  "sum double, avg double")
    line = logs.window_stats_log_lines(stats).first().line
    assert line == "Key:1(2024,01,01 00:00:00 ~ 2024,01,01 00:00:05) Count:5 Sum:0.9 Avg:0.18"
    counts = spark.createDataFrame([("HELLO", 3)], "word string, count long")
    assert logs.word_count_log_lines(counts).first().line == "HELLO count:3"
    stamped = spark.createDataFrame([(1, "Hello", t)], "value_id long, value string, event_time timestamp")
    assert [r.line for r in logs.stamp_log_lines(stamped).collect()] == ["2024-01-01T00:00:00.000Z", "Hello"]
