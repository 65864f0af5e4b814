"""Forecasts, noun pairs, topics, tags and level shifts, on test tables and on small made-up rows."""

import datetime as dt
import itertools
import json
import os

import numpy as np
from pyspark.sql import functions as F

from tests import brute_force as ref
from tideline import jobs
from tideline.operators.graph import connected_groups
from tideline.plans import forecast, gauges, tagging, topics
from tideline.plans.cooccurrence import hourly_top_noun_pairs
from tideline.plans.digest import trend_digest

POSTS = "message_id long, publish_time timestamp, author_id long, payload string"
START = dt.datetime(2026, 3, 2)


def made_up_posts(spark, texts):
    rows = [(i, START + dt.timedelta(minutes=7 * i), 1, json.dumps({"text": text, "lang": "en"})) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, POSTS)


def lexicon(spark):
    return spark.createDataFrame([("the", "OTHER", None)], "word string, tag string, score double")


def test_forecast_beats_its_yardsticks(spark, sf001):
    rows = jobs.trend_forecast(spark, sf001).where("actual IS NOT NULL").collect()
    counts = ref.noun_window_counts(ref.Feed(sf001), 3600)
    errors = np.zeros(3)
    for r in rows:
        assert r.actual == counts.get((r.window_start, r.noun), 0) and r.predicted >= 0
        before = counts.get((r.window_start - dt.timedelta(hours=1), r.noun), 0)
        errors += (r.actual - r.predicted) ** 2, (r.actual - before) ** 2, r.actual ** 2
    assert errors[0] <= 0.9 * min(errors[1:])


def test_forecast_uses_no_later_posts(spark, sf001):
    posts, words = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("posts", "lexicon"))
    whole = forecast.trend_forecast(posts, words)
    hour = whole.agg(F.min("window_start")).first()[0] + dt.timedelta(hours=9)
    cut = forecast.trend_forecast(posts.where(F.col("publish_time") < hour), words).where(F.col("window_start") == hour)
    known, coming = ({r.noun: r.predicted for r in table.collect()} for table in (whole.where(F.col("window_start") == hour), cut))
    assert known.keys() == coming.keys() and known and all(abs(known[n] - coming[n]) < 1e-9 for n in known)
    assert forecast.trend_forecast(posts.limit(0), words).count() == 0


def test_pairs_of_single_posts_compete_by_name(spark):
    texts = ["d c b a", "z y the", "b a x", "one", "a b", "", "m n o p q r s t"]
    rows = hourly_top_noun_pairs(made_up_posts(spark, texts), lexicon(spark), k=4).orderBy("rank").collect()
    assert [(r.noun_a, r.noun_b, r.posts) for r in rows] == [("a", "b", 3), ("a", "c", 1), ("a", "d", 1), ("a", "x", 1)]


def test_connected_groups_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, 3), (3, 5), (9, 7)]
    groups = {r.node: r.component for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert groups == {**{i: 100 for i in range(100, 161)}, 3: 3, 5: 3, 7: 7, 9: 7}
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_headline_words_get_their_tags_in_context(spark, sf001):
    got = {(r.headline_id, r.position): r.tag for r in jobs.context_tagger(spark, sf001).collect()}
    known = [(got[row["headline_id"], i] == tag) for row in ref.load(sf001, "headlines") if row["tags"] and row["text"]
             and sum((row["headline_id"], i) in got for i in range(len(row["tags"]) + 1)) == len(row["tags"])
             for i, tag in enumerate(row["tags"]) if tag]
    assert np.mean(known) >= 0.97 and len(known) > 10_000


def test_decoding_finds_the_best_of_all_taggings():
    model = tagging.TagModel()
    random = np.random.default_rng(2)
    model.runs = random.integers(0, 9, model.runs.shape).astype(float)
    for word in ("run", "the", "fast", "dog"):
        for tag in range(tagging.EDGE):
            model.add_word(word, tag, int(random.integers(1, 9)))
    text, links, edge = ["the", "dog", "run", "new"], model.links(), tagging.EDGE

    def score(tags):
        padded = (edge, edge, *tags, edge)
        words = sum(np.log(model.tag_chances(w)[t] / model.tag_chances("")[t]) for w, t in zip(text, tags))
        return words + sum(links[padded[i: i + 3]] for i in range(len(padded) - 2))

    best = max(itertools.product(range(edge), repeat=len(text)), key=score)
    assert model.decode([text, [], text[:1]])[0] == [tagging.TAGS[t] for t in best]


def test_level_shifts_equal_an_exhaustive_search():
    random = np.random.default_rng(3)
    for penalty in (0.1, 2.0, 50.0):
        counts = random.integers(1, 4, 9).astype(float)
        points = [random.normal(3 * (i // 4), 1, int(n)) for i, n in enumerate(counts)]

        def cost(starts):
            parts = [np.concatenate(points[a:b]) for a, b in zip(starts, [*starts[1:], len(points)])]
            return sum(((p - p.mean()) ** 2).sum() + penalty for p in parts)

        every = [[0, *cuts] for size in range(len(points)) for cuts in itertools.combinations(range(1, len(points)), size)]
        found = gauges.best_cuts(counts, np.array([p.sum() for p in points]), np.array([(p ** 2).sum() for p in points]), penalty)
        assert np.isclose(cost(found), min(map(cost, every)))


def test_periods_of_a_gauge(spark):
    # Made-up lines: a level of 1 for ten minutes, then 9; the others are left out.
    rows = [(i, START + dt.timedelta(seconds=30 * i), f"4,{1 if i < 20 else 9},x") for i in range(40)]
    rows += [(90, START, "4,nan,x"), (91, None, "4,500,x"), (92, START, "x,500,x"), (93, START, None)]
    got = gauges.reading_level_shifts(spark.createDataFrame(rows, "line_no long, event_time timestamp, line string")).orderBy("period").collect()
    minutes = [START + dt.timedelta(minutes=m) for m in (0, 9, 10, 19)]
    assert [tuple(r) for r in got] == [(4, 1, minutes[0], minutes[1], 20, 1.0), (4, 2, minutes[2], minutes[3], 20, 9.0)]


def test_digest_posts_are_closest_to_all(spark, sf001):
    feed = ref.Feed(sf001)
    want, got = ref.trend_digest(feed), {(r.day, r.noun): r for r in jobs.trend_digest(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for key, (posts, closeness) in want.items():
        row = got[key]
        assert row.posts == posts and row.text == feed.english[row.message_id]
        assert np.isclose(row.closeness, max(closeness.values())) and np.isclose(closeness[row.message_id], row.closeness)


def test_digest_reads_texts_of_chosen_posts_only(spark):
    posts = made_up_posts(spark, ["harbor pier", "harbor quay", "harbor pier boat", "storm"])
    digest = trend_digest(posts, lexicon(spark), k=1)
    assert [(r.noun, r.posts, r.text) for r in digest.collect()] == [("harbor", 3, "harbor pier boat")]
    plan = digest._jdf.queryExecution().optimizedPlan().toString()
    # Payloads are parsed above the join that leaves out all other posts.
    assert 0 < plan.find("Generate") < plan.find("LeftSemi")


def test_topics_explain_unseen_posts_better_than_one_for_all(spark):
    # Made-up posts: by turns, an hour is about tea or about rain.
    random, rows = np.random.default_rng(5), []
    themes = [["tea", "cup", "milk", "sugar"], ["rain", "cloud", "storm", "wind"]]
    for i in range(3000):
        hour = i % 24
        words = [*random.choice(themes[hour // 4 % 2], 3), *random.choice(["we", "like", "it", "now", "very"], 4)]
        rows.append((i, START + dt.timedelta(hours=hour), 1, json.dumps({"text": " ".join(words), "lang": "en"})))
    posts = spark.createDataFrame([*rows, (9000, START, 1, json.dumps({"text": "#", "lang": "en"}))], POSTS)
    words = topics.post_words(posts)
    model = topics.fit_topics(words.where("message_id % 5 > 0"), topics=2)
    unseen = words.where("message_id % 5 = 0").join(model.words, "word").join(model.hours, "hour")
    mixed = F.aggregate(F.zip_with("log_chance", "log_share", lambda a, b: F.exp(a + b)), F.lit(0.0), lambda a, b: a + b)
    gain = unseen.agg(F.avg(F.log(mixed) - F.log("share"))).first()[0]
    assigned = topics.post_topics(posts, topics=2).collect()
    by_theme = [{r.topic for r in assigned if r.message_id < 9000 and r.message_id % 24 // 4 % 2 == theme} for theme in (0, 1)]
    assert gain > 0.01 and len(assigned) == 3001 and len(by_theme[0]) == len(by_theme[1]) == 1 and by_theme[0] != by_theme[1]
