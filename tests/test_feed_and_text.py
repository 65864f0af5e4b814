"""Feed validation and text analysis on small made-up posts."""

import datetime as dt
import json

from tideline.plans import feed, terms

T0 = dt.datetime(2024, 1, 1)
LEXICON = [("fast", "ADJ", 1.0), ("slow", "ADJ", -1.0), ("and", "OTHER", None), ("is", "OTHER", None),
           ("perfect", "ADJ", 1.0)]

# Made-up feed messages covering every refusal reason.
PAYLOADS = [
    (1, 1, '{"text":"Fast Spark and fast data","lang":"en"}'),
    (2, 2, '{"text":"datos","lang":"es"}'),
    (3, 3, '{"text":"spark","lang":"EN"}'),
    (4, 4, '{"delete":{"id":1}}'),
    (5, 5, '{"text":5,"lang":"en"}'),
    (6, 6, '{"text":"spark"'),
    (7, 7, '{"text":"spark"}'),
    (8, 29, '{"text":"#Spark http://a.example/x httpd","lang":"en"}'),
    (9, 30, '{"text":"Data is slow","lang":"en"}'),
    (10, 31, '﻿{"text":"bom","lang":"en"}'),
    (11, 32, '{"text":"a","text":"b","lang":"en"}'),
    (12, 33, '{"text":"x","lang":"en"} {"text":"y"}'),
    (13, 34, '{"text":"x","lang":["en"]}'),
    (14, 35, '[1,2]'),
    (15, 36, ''),
    (16, 37, '{"text":null,"lang":"en"}'),
    (17, 38, '{"text":"x","lang":null}'),
    (18, 39, '{"text":"","lang":"en"}'),
    (1, 1, '{"text":"Fast Spark and fast data","lang":"en"}'),  # a redelivered copy
]


def posts_df(spark, payloads=PAYLOADS):
    rows = [(mid, T0 + dt.timedelta(seconds=s), 100 + mid, p) for mid, s, p in payloads]
    return spark.createDataFrame(rows, "message_id long, publish_time timestamp, author_id long, payload string")


def lexicon_df(spark):
    return spark.createDataFrame(LEXICON, "word string, tag string, score double")


def test_reasons(spark):
    got = {r.message_id: r.reason for r in feed.post_rejects(posts_df(spark)).collect()}
    assert got == {2: "not_english", 3: "not_english", 4: "no_text", 5: "text_not_string", 6: "bad_json",
                   7: "no_lang", 10: "bad_json", 11: "bad_json", 12: "bad_json", 13: "lang_not_string",
                   14: "bad_json", 15: "bad_json", 16: "no_text", 17: "no_lang"}


def test_english_texts_and_rejects_partition_the_messages(spark):
    df = posts_df(spark)
    english = {r.message_id for r in feed.english_post_texts(df).collect()}
    rejected = {r.message_id for r in feed.post_rejects(df).collect()}
    assert english == {1, 8, 9, 18}
    assert not english & rejected
    assert english | rejected == {m for m, _, _ in PAYLOADS}


def test_trending_counts(spark):
    got = {(r.kind, r.date, r.term): r["count"] for r in terms.trending_terms(posts_df(spark), lexicon_df(spark)).collect()}
    nine = dt.datetime(2024, 1, 1, 9)
    assert got == {("noun", nine, "spark"): 2, ("noun", nine, "data"): 1,
                   ("noun", nine + dt.timedelta(seconds=30), "data"): 1,
                   ("adj", nine, "fast"): 2, ("adj", nine + dt.timedelta(seconds=30), "slow"): 1}


def test_analysis_lists_and_polarity(spark):
    payloads = [(1, 0, json.dumps({"text": "The perfect search engine", "lang": "en"})),
                (2, 0, json.dumps({"text": "", "lang": "en"})),
                (3, 0, json.dumps({"text": "#Spark http://a.example/x httpd", "lang": "en"}))]
    got = {r.message_id: r for r in terms.analyze_text(posts_df(spark, payloads), lexicon_df(spark)).collect()}
    assert got[1].nouns == ["the", "search", "engine"] and got[1].adjs == ["perfect"] and got[1].polarity == 1.0
    assert got[2].nouns == [] and got[2].adjs == [] and got[2].polarity == 0.0
    assert got[3].nouns == ["#", "spark", "http://a.example/x", "httpd"]


def test_route_through_lists_equals_direct_counts(spark):
    df, lex = posts_df(spark), lexicon_df(spark)
    lists = terms.tag_term_lists(df, lex)
    assert lists.count() == 2 * terms.extract_terms(df, lex).count()
    from_lists = sorted(t for r in lists.filter("tag = 'NOUN'").collect() for t in r.terms
                        if t != "#" and not t.startswith("http"))
    direct = sorted(r.noun for r in terms.noun_occurrences(df, lex).collect())
    assert from_lists == direct


def test_unicode_case_and_tokens(spark):
    # made-up post text with non-ASCII letters, digits and a lone '#'
    payloads = [(1, 0, json.dumps({"text": "STRASSE Straße ΟΔΟΣ ２３ # ﬁne", "lang": "en"}))]
    r = terms.tag_tokens(posts_df(spark, payloads), lexicon_df(spark)).orderBy("position").collect()
    assert [x.token for x in r] == ["strasse", "straße", "οδος", "２３", "#", "ﬁne"]


def test_shapes_and_language_mix(spark):
    df = posts_df(spark)
    shapes = {}
    for r in feed.payload_shape_counts(df).collect():
        shapes[r.shape] = shapes.get(r.shape, 0) + r.messages
    assert shapes == {"lang,text": 10, "delete": 1, "text": 1, "<invalid>": 6}
    mix = {}
    for r in feed.language_mix_per_window(df).collect():
        mix[r.lang] = mix.get(r.lang, 0) + r.messages
    assert mix == {"en": 6, "es": 1, "EN": 1, "<none>": 4, "<invalid>": 6}


def test_review_sample_is_reproducible_and_bounded(spark, sf001):
    from tideline.sources import read_table

    posts = read_table(spark, sf001, "posts")
    a = {r.message_id for r in feed.review_sample(posts, 0.05, seed=3).collect()}
    b = {r.message_id for r in feed.review_sample(posts, 0.05, seed=3).collect()}
    assert a == b
    n = feed.readable_posts(posts).select("message_id").distinct().count()
    assert abs(len(a) - 0.05 * n) <= 4 * (0.05 * 0.95 * n) ** 0.5 + 1


def test_posts_table_fields(spark):
    payload = json.dumps({"text": " Hi ", "lang": "en", "id": 42, "created_at": "Mon Jan 01 00:00:05 +0000 2024",
                          "entities": {"hashtags": [{"text": "A"}, {"text": 5}, {"text": "b"}]}})
    bad_day = json.dumps({"text": "x", "created_at": "Tue Jan 01 00:00:05 +0000 2024", "id": "7"})
    got = {r.message_id: r for r in feed.posts_table(posts_df(spark, [(1, 0, payload), (2, 0, bad_day)])).collect()}
    assert got[1].text == " Hi " and got[1].post_id == 42 and got[1].hashtags == ["A", "b"]
    assert got[1].created_at == dt.datetime(2024, 1, 1, 0, 0, 5)
    assert got[2].created_at is None and got[2].post_id is None and got[2].lang is None
