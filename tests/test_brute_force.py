"""Jobs without reference SQL compared with brute-force Python at sf0.01."""

import pytest

from tests import brute_force as ref
from tests.compare import same_rows
from tideline import jobs

FEED_CASES = ["english_post_texts", "post_rejects", "reject_counts_per_window", "language_mix_per_window",
              "payload_shape_counts", "hashtag_counts", "tag_tokens", "analyze_text", "sentiment_polarity",
              "noun_occurrences", "unknown_word_counts", "top_terms_per_window", "hourly_term_counts",
              "sliding_term_counts", "window_sentiment", "author_sentiment", "sentiment_by_hashtag",
              "term_bursts", "new_terms", "sliding_term_counts_batch", "daily_trend_report", "apply_deletions",
              "hourly_top_noun_pairs", "noun_cooccurrence_components", "trend_starters"]


@pytest.fixture(scope="module")
def feed(sf001):
    return ref.Feed(sf001)


@pytest.mark.parametrize("name", FEED_CASES)
def test_feed_job_matches_brute_force(spark, sf001, feed, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]
    want = list(getattr(ref, name)(feed))
    ok, diff = same_rows(got, want)
    assert ok, f"{name}: {diff}"


@pytest.mark.parametrize("job", ["trending_terms", "trending_terms_batch"])
def test_trending_matches_brute_force(spark, sf001, feed, job):
    got = [tuple(r) for r in getattr(jobs, job)(spark, sf001).collect()]
    ok, diff = same_rows(got, ref.trending_terms(feed))
    assert ok, diff


@pytest.mark.parametrize("name", ["payload_counts", "word_count", "trending_phrases"])
def test_value_counts_match_brute_force(spark, sf001, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]
    ok, diff = same_rows(got, getattr(ref, name)(sf001))
    assert ok, f"{name}: {diff}"


def test_heavy_hitter_nouns_meet_their_bounds(spark, sf001, feed):
    share, eps = 0.01, 0.001
    counts = ref.noun_window_counts(feed, 3600)
    totals = {}
    for (w, _), n in counts.items():
        totals[w] = totals.get(w, 0) + n
    got = {(r.window_start, r.noun): r.est_count for r in jobs.approx_term_counts(spark, sf001).collect()}
    for (w, t), est in got.items():
        assert abs(est - counts[(w, t)]) <= eps * totals[w]
        assert counts[(w, t)] >= (share - eps) * totals[w]
    for (w, t), c in counts.items():
        if c >= share * totals[w]:
            assert (w, t) in got
