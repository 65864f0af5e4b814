"""Message-topic laws, estimates and labels on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from tideline.plans import feed, labels, readings, terms, words
from tideline.sources import read_table


def test_word_count_folds_case_and_sums_to_rows(spark, sf001):
    values = read_table(spark, sf001, "word_values")
    counts = words.word_count(values)
    assert counts.agg(F.sum("count")).first()[0] == values.filter("value is not null").count()
    made_up = spark.createDataFrame([(1, "Ping"), (2, "PING"), (3, "ping"), (4, "ß"), (5, "SS"), (6, None),
                                     (7, ""), (8, " ping")], "value_id long, value string")
    got = {r.word: r["count"] for r in words.word_count(made_up).collect()}
    assert got == {"PING": 3, "SS": 2, "": 1, " PING": 1}


def test_distinct_estimate_within_five_percent(spark, sf001):
    values = read_table(spark, sf001, "word_values")
    exact = values.filter("value is not null").select(F.upper("value")).distinct().count()
    est = words.approx_distinct_words(values).first().estimate
    assert abs(est - exact) <= 0.05 * exact


def test_top_words_meet_their_error_bounds(spark, sf001):
    values = read_table(spark, sf001, "word_values")
    exact = {r.word: r["count"] for r in words.word_count(values).collect()}
    n = sum(exact.values())
    eps = 0.001
    top = {r.word: r.est_count for r in words.approx_top_words(values, 20, eps).collect()}
    kth = sorted(exact.values(), reverse=True)[19]
    assert len(top) <= 20
    assert all(abs(est - exact[w]) <= eps * n for w, est in top.items())
    assert all(w in top for w, c in exact.items() if c > kth + 2 * eps * n)
    assert not any(exact[w] < kth - 2 * eps * n for w in top)


def test_frequent_items_bounds_with_a_tiny_summary(spark):
    from tideline.operators.heavy_hitters import frequent_items

    # made-up stream: one hot item, a few warm ones and a long tail
    rows = [("g", "hot")] * 400 + [("g", f"warm{i % 4}") for i in range(200)] + [("g", f"t{i}") for i in range(400)]
    df = spark.createDataFrame(rows, "grp string, item string").repartition(6)
    got = {r.item: r.n for r in frequent_items(df, ["grp"], "item", 0.05).collect()}
    exact = {"hot": 400, **{f"warm{i}": 50 for i in range(4)}}
    n = len(rows)
    assert "hot" in got
    for item, est in got.items():
        true = exact.get(item, 1)
        assert abs(est - true) <= 0.05 * n


@pytest.mark.parametrize("q", [0.5, 0.9, 0.99])
def test_point_quantiles_within_rank_error(spark, sf001, q):
    lines = read_table(spark, sf001, "reading_lines")
    pts = readings.measurements(lines).filter(~F.isnan("point") & (F.abs("point") != float("inf")))
    by_cat = {}
    for r in pts.select("category", "point").collect():
        by_cat.setdefault(r.category, []).append(r.point)
    col = {0.5: "p50", 0.9: "p90", 0.99: "p99"}[q]
    for r in readings.approx_point_quantiles(lines).collect():
        values = sorted(by_cat[r.category])
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
        assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_consensus_label_agreement(spark):
    t = "2024-01-01 00:00:0"
    rows = [(1, "a", 1, t + "1"), (1, "b", 1, t + "1"), (1, "c", -1, t + "1"),
            (2, "a", 1, t + "1"), (2, "b", -1, t + "1"),
            (3, "a", 1, t + "1"), (3, "a", None, t + "2"), (3, "b", 0, t + "1"), (3, "b", 0, t + "1"),
            (4, "a", None, t + "1")]
    df = spark.createDataFrame(rows, "message_id long, rater string, polarity int, rated_at string") \
        .withColumn("rated_at", F.to_timestamp("rated_at"))
    got = {r.message_id: (r.votes, r.label, round(r.agreement, 6)) for r in labels.label_consensus(df).collect()}
    assert got == {1: (3, 1, round(2 / 3, 6)), 2: (2, None, 0.5), 3: (1, 0, 1.0)}


def test_hourly_counts_add_up_to_window_counts(spark, sf001):
    posts, lex = read_table(spark, sf001, "posts"), read_table(spark, sf001, "lexicon")
    hourly = terms.hourly_term_counts(posts, lex).agg(F.sum("count")).first()[0]
    windows = terms.term_counts(posts, lex).agg(F.sum("count")).first()[0]
    assert hourly == windows


def test_message_counts_add_up(spark, sf001):
    posts = read_table(spark, sf001, "posts")
    distinct = posts.select("message_id").distinct().count()
    assert feed.language_mix_per_window(posts).agg(F.sum("messages")).first()[0] == distinct
    assert feed.reject_counts_per_window(posts).agg(F.sum("messages")).first()[0] == distinct
    assert feed.payload_shape_counts(posts).agg(F.sum("messages")).first()[0] == distinct
