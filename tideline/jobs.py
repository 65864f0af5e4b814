"""Every job bound to the tables of one folder: ``job(spark, base_dir)``.

Each function reads the tables it needs from ``base_dir`` (Parquet files
named ``<table>.parquet``) and returns the result DataFrame.  Jobs that
maintain tables (loads, merges, streams) write them under the session's
checkpoint folder and return what they wrote.  Jobs that log their rows take
``log_dir``; without it they log to a new ``<job>-log-...`` folder there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.plans import (alerts, bus, cooccurrence, deletions, digest, extensions, feed, forecast, gauges, headlines, labels, pairs,
                            readings, summaries, tagging, terms, topics, words)
from tideline.session import new_work_dir
from tideline.sinks import logs
from tideline.sinks.logs import write_log
from tideline.sinks.tables import store_rows
from tideline.sources import read_table


def _posts(spark, base):
    return read_table(spark, base, "posts")


def _lexicon(spark, base):
    return read_table(spark, base, "lexicon")


# Post feed ---------------------------------------------------------------

def english_post_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased text of every distinct English post."""
    return feed.english_post_texts(_posts(spark, base_dir))


def post_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages that are not readable English posts, with the first failed check."""
    return feed.post_rejects(_posts(spark, base_dir))


def reject_counts_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per minute: distinct messages accepted as English posts and refused per reason."""
    return feed.reject_counts_per_window(_posts(spark, base_dir))


def language_mix_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per minute and declared language (as written): distinct messages."""
    return feed.language_mix_per_window(_posts(spark, base_dir))


def payload_shape_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour and payload shape (sorted top-level keys): distinct messages."""
    return feed.payload_shape_counts(_posts(spark, base_dir))


def author_post_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour and author: distinct messages, whatever the payload holds."""
    return feed.author_post_counts(_posts(spark, base_dir))


def hashtag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour and lower-cased declared hashtag: occurrences and messages."""
    return feed.hashtag_counts(_posts(spark, base_dir))


def approx_post_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per declared language: messages, and median and 90th percentile of the text length in code
    points (rank error at most 1/accuracy).
    """
    return feed.approx_post_length_quantiles(_posts(spark, base_dir))


def approx_distinct_authors_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour: estimated distinct authors (HyperLogLog++) and exact messages."""
    return feed.approx_distinct_authors_per_window(_posts(spark, base_dir))


def review_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reproducible Bernoulli sample of readable messages for human rating."""
    return feed.review_sample(_posts(spark, base_dir))


def author_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity sessions per author, split by silences longer than the gap."""
    return feed.author_sessions(_posts(spark, base_dir))


# Text analysis -------------------------------------------------------------

def tag_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token occurrence of English posts with its tag and score."""
    return terms.tag_tokens(_posts(spark, base_dir), _lexicon(spark, base_dir))


def extract_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per English post: nouns and adjectives in text order, repeats kept."""
    return terms.extract_terms(_posts(spark, base_dir), _lexicon(spark, base_dir))


def sentiment_polarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per English post: mean score of scored tokens (0.0 if none) and their number."""
    return terms.sentiment_polarity(_posts(spark, base_dir), _lexicon(spark, base_dir))


def analyze_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per English post: nouns, adjectives and polarity in one record."""
    return terms.analyze_text(_posts(spark, base_dir), _lexicon(spark, base_dir))


def tag_term_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly two rows per English post: ('NOUN', nouns) and ('ADJ', adjs)."""
    return terms.tag_term_lists(_posts(spark, base_dir), _lexicon(spark, base_dir))


def noun_occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every countable noun occurrence (no '#', nothing starting with 'http')."""
    return terms.noun_occurrences(_posts(spark, base_dir), _lexicon(spark, base_dir))


def unknown_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words the lexicon lacks: occurrences and distinct posts per word."""
    return terms.unknown_word_counts(_posts(spark, base_dir), _lexicon(spark, base_dir))


def trending_terms_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term counts per 30-second window; ``date`` is the window start as wall time in ``zone``."""
    return terms.trending_terms(_posts(spark, base_dir), _lexicon(spark, base_dir))


def top_terms_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """The k most frequent terms per kind and window (count desc, term asc)."""
    return terms.top_terms_per_window(_posts(spark, base_dir), _lexicon(spark, base_dir))


def hourly_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per kind, hour and term: occurrences and distinct English posts."""
    return terms.hourly_term_counts(_posts(spark, base_dir), _lexicon(spark, base_dir))


def sliding_term_counts_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Noun occurrences per sliding window (each post falls in size/slide windows)."""
    return terms.sliding_term_counts(_posts(spark, base_dir), _lexicon(spark, base_dir))


def window_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per window: English posts, posts with a scored token, mean polarity."""
    return terms.window_sentiment(_posts(spark, base_dir), _lexicon(spark, base_dir))


def author_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per author and UTC day: English posts and their mean polarity."""
    return terms.author_sentiment(_posts(spark, base_dir), _lexicon(spark, base_dir))


def sentiment_by_hashtag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per declared hashtag (lower-cased): English posts and their mean polarity."""
    return terms.sentiment_by_hashtag(_posts(spark, base_dir), _lexicon(spark, base_dir))


def term_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nouns whose window count is at least ``min_count`` and ``factor`` times their mean count over
    the ``history`` windows just before (absent = 0).
    """
    return terms.term_bursts(_posts(spark, base_dir), _lexicon(spark, base_dir))


def new_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the feed and return each noun once, at its first window, with its count there."""
    from tideline.streaming import trending

    out = new_work_dir(spark, "new_terms")
    trending.run_new_nouns(spark, base_dir, out)
    return trending.new_noun_table(spark, out)


def approx_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heavy-hitter nouns per hour: nouns holding at least ``share`` of the hour's noun occurrences,
    with their counts.
    """
    return terms.approx_term_counts(_posts(spark, base_dir), _lexicon(spark, base_dir))


# Key/value lines -------------------------------------------------------------

def _pairs(spark, base):
    return read_table(spark, base, "pair_lines")


def parse_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line with key and value, or reason 'too_few_fields'."""
    return pairs.parse_pairs(_pairs(spark, base_dir))


def latest_value_per_key_window(spark: SparkSession, base_dir: str, log_dir: str | None = None) -> DataFrame:
    """Last value per key and 5-second window; rejected lines go to
    ``log_dir/rejects`` and one 'Key:<k> Value:<v>' line per row to
    ``log_dir/lines``."""
    lines = _pairs(spark, base_dir)
    log_dir = log_dir or new_work_dir(spark, "latest_value_per_key_window-log")
    result = store_rows(pairs.latest_value_per_key_window(lines), new_work_dir(spark, "latest_value_per_key_window"))
    pairs.pair_rejects(lines).write.mode("append").parquet(f"{log_dir}/rejects")
    write_log(logs.key_value_log_lines(result), f"{log_dir}/lines")
    return result


def group_values_per_key_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """All values of each key in each window, ordered by (event_time, line_no)."""
    return pairs.group_values_per_key_window(_pairs(spark, base_dir))


def pair_value_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value history per key: runs of equal consecutive values with the interval each held."""
    return pairs.pair_value_intervals(_pairs(spark, base_dir))


def latest_value_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge all lines into a new keyed table and return it."""
    table = pairs.LatestValueTable(spark, new_work_dir(spark, "latest_value_per_key"))
    return table.merge(_pairs(spark, base_dir))


# Measurement lines -------------------------------------------------------------

def _readings(spark, base):
    return read_table(spark, base, "reading_lines")


def assign_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line with an event time, with its tumbling window."""
    return pairs.assign_windows(_readings(spark, base_dir))


def parse_measurements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line typed, or with the first failed check as reason."""
    return readings.parse_measurements(_readings(spark, base_dir))


def window_category_stats(spark: SparkSession, base_dir: str, log_dir: str | None = None) -> DataFrame:
    """Count, sum and mean per category and 5-second window; rejected lines
    go to ``log_dir/rejects``, every parsed row to ``log_dir/passed`` and one
    report line per result row to ``log_dir/lines``."""
    lines = store_rows(readings.parse_measurements(_readings(spark, base_dir)), new_work_dir(spark, "parsed-readings"))
    log_dir = log_dir or new_work_dir(spark, "window_category_stats-log")
    result = store_rows(readings.window_category_stats(lines), new_work_dir(spark, "window_category_stats"))
    readings.measurement_rejects(lines).write.mode("append").parquet(f"{log_dir}/rejects")
    write_log(logs.measurement_log_lines(readings.measurements(lines)), f"{log_dir}/passed")
    write_log(logs.window_stats_log_lines(result), f"{log_dir}/lines")
    return result


def category_stats_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, sum, mean, min and max of point per category and hour."""
    return readings.category_stats_hourly(_readings(spark, base_dir))


def category_stats_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, sum, mean and distinct texts per category over all lines."""
    return readings.category_stats_total(_readings(spark, base_dir))


def reading_text_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed lines per (category, text)."""
    return readings.reading_text_counts(_readings(spark, base_dir))


def approx_point_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: finite points and their 50th/90th/99th percentiles (each an observed point,
    rank error at most n/accuracy).
    """
    return readings.approx_point_quantiles(_readings(spark, base_dir))


def custom_window_reducer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category and 5-second window, a user reducer's statistics."""
    return extensions.custom_window_reducer(_readings(spark, base_dir))


# Summary lines -------------------------------------------------------------

def _summaries(spark, base):
    return read_table(spark, base, "summary_lines")


def parse_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every summary line typed with decoded category, or the first failing piece as reason."""
    return summaries.parse_summaries(_summaries(spark, base_dir)).drop("line")


def summary_table_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every batch into a new summary table and return the table."""
    path = new_work_dir(spark, "summary_table")
    return summaries.summary_table_load(spark, _summaries(spark, base_dir), path)


def summary_daily_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day and category: rows, total count, total sum and their ratio."""
    return summaries.summary_daily_rollup(_summaries(spark, base_dir))


def summary_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge every batch into a new keyed summary table and return it."""
    table = summaries.keyed_summaries(spark, new_work_dir(spark, "summary_upsert"))
    return summaries.merge_summaries(table, _summaries(spark, base_dir))


# Message topic -------------------------------------------------------------

def _bus(spark, base):
    return read_table(spark, base, "bus_messages")


def message_event_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row with its event time, lag behind publish time, and the reason when the time cannot
    be read.
    """
    return bus.message_event_times(_bus(spark, base_dir))


def message_dedup_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """First delivery of each publisher id, with the number of copies."""
    return bus.message_dedup_by_id(_bus(spark, base_dir))


def payload_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct message_ids per upper-cased payload."""
    return bus.payload_counts(_bus(spark, base_dir))


def redelivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publisher ids carried by more than one row, with delivery statistics."""
    return bus.redelivery_report(_bus(spark, base_dir))


def approx_message_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour of publish time: messages and 50/95/99th percentiles of the event-to-publish lag in
    milliseconds.
    """
    return bus.approx_message_lag_quantiles(_bus(spark, base_dir))


def late_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages a streaming window count would drop as too late."""
    return bus.late_messages(_bus(spark, base_dir))


def message_ingest_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept messages with event time and upper-cased payload."""
    return bus.message_ingest(_bus(spark, base_dir))


def message_window_counts_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept messages per payload and event-time window."""
    return bus.message_window_counts(_bus(spark, base_dir))


# Word values -------------------------------------------------------------

def _words(spark, base):
    return read_table(spark, base, "word_values")


def word_count(spark: SparkSession, base_dir: str, log_dir: str | None = None) -> DataFrame:
    """Counts per upper-cased value, logged as one line per row ('<word> count:<n>')."""
    counts = store_rows(words.word_count(_words(spark, base_dir)), new_work_dir(spark, "word_count"))
    write_log(logs.word_count_log_lines(counts), log_dir or new_work_dir(spark, "word_count-log"))
    return counts


def stamp_values(spark: SparkSession, base_dir: str, log_dir: str | None = None) -> DataFrame:
    """Rows stamped with the clock; the time and the value are logged as two lines per row."""
    # Written once, so the log and the returned rows carry the same stamps.
    stamped = store_rows(words.stamp_values(_words(spark, base_dir)), new_work_dir(spark, "stamp_values"))
    write_log(logs.stamp_log_lines(stamped), log_dir or new_work_dir(spark, "stamp_values-log"))
    return stamped


def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct identities (HyperLogLog++) and the exact non-null rows."""
    return words.approx_distinct_words(_words(spark, base_dir))


def approx_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The k most frequent identities with their counts."""
    return words.approx_top_words(_words(spark, base_dir))


# Labels and user code -------------------------------------------------------

def label_consensus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per message: votes, the majority polarity (null on a tie for most) and the share of raters
    choosing the most chosen polarity.
    """
    return labels.label_consensus(read_table(spark, base_dir, "sentiment_labels"))


def flat_map_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every @mention of every readable post, via a row-to-rows user function."""
    return extensions.flat_map_mentions(_posts(spark, base_dir))


# Continuous jobs, run over everything available --------------------------------

def trending_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the feed into new noun and adjective tables; return current counts."""
    from tideline.streaming import trending

    out = new_work_dir(spark, "trending_terms")
    trending.run_trending_terms(spark, base_dir, out)
    return trending.trending_tables(spark, out)


def trending_terms_late_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the feed with windows closed at the watermark; return closed windows."""
    from tideline.streaming import trending

    return trending.run_trending_terms_closed(spark, base_dir, new_work_dir(spark, "trending_closed"))


def message_ingest(spark: SparkSession, base_dir: str, log_dir: str | None = None) -> DataFrame:
    """Stream the message topic into a new ingest table and return it; every
    micro-batch logs its messages, one line each."""
    from tideline.streaming import ingest

    out = new_work_dir(spark, "message_ingest")
    ingest.run_message_ingest(spark, base_dir, out, log_dir=log_dir or new_work_dir(spark, "message_ingest-log"))
    return ingest.message_ingest_table(spark, out)


def message_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the topic and count its messages per payload and window once all of it has been read."""
    from tideline.streaming import ingest

    return ingest.run_message_totals(spark, base_dir, new_work_dir(spark, "message_totals"))


def posts_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the feed into new posts and quarantine tables; return the posts."""
    from tideline.streaming import ingest

    out = new_work_dir(spark, "posts_ingest")
    ingest.run_posts_ingest(spark, base_dir, out)
    return ingest.posts_ingest_table(spark, out)


def window_category_stats_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream measurement lines; return the windows closed so far."""
    from tideline.streaming import ingest

    return ingest.run_window_category_stats(spark, base_dir, new_work_dir(spark, "category_stats_stream"))


# Learned models -------------------------------------------------------------

def language_identification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per readable message: its usable declared language (or null) and a predicted language learned
    from text (word and character 3-gram counts).
    """
    from tideline.plans import learning

    return learning.language_identification(_posts(spark, base_dir))


def sentiment_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per English post: a polarity class in {-1, 0, 1}."""
    from tideline.plans import learning

    return learning.sentiment_model(_posts(spark, base_dir), read_table(spark, base_dir, "sentiment_labels"),
                                    _lexicon(spark, base_dir))


def unknown_word_tagger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag the words of English posts that the lexicon lacks, with a model of word endings learned
    from the lexicon.
    """
    from tideline.plans import learning

    return learning.unknown_word_tagger(_posts(spark, base_dir), _lexicon(spark, base_dir))


def lexicon_polarity_propagation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extend lexicon scores to unscored words through the posts they share."""
    from tideline.plans import learning

    return learning.lexicon_polarity_propagation(spark, _posts(spark, base_dir), _lexicon(spark, base_dir))


# Side outputs -------------------------------------------------------------

def posts_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages refused by ``posts_table`` with the reason."""
    return feed.posts_quarantine(_posts(spark, base_dir))


def measurement_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that cannot join a window: parse failures or no event time."""
    return readings.measurement_rejects(_readings(spark, base_dir))


def message_window_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the topic with a watermark; return the windows closed so far."""
    from tideline.streaming import ingest

    return ingest.run_message_window_counts(spark, base_dir, new_work_dir(spark, "message_window_counts"))


def sliding_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the feed into a sliding-window noun count table; return current counts."""
    from tideline.streaming import trending

    out = new_work_dir(spark, "sliding_term_counts")
    trending.run_sliding_noun_counts(spark, base_dir, out)
    return trending.sliding_noun_table(spark, out)


# Alerts and reports -------------------------------------------------------------

def author_burst_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Authors whose hourly message count jumps well above their recent mean."""
    return alerts.author_burst_alerts(_posts(spark, base_dir))


def publisher_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods in which a publishing service was silent for unusually long."""
    return alerts.publisher_outages(_bus(spark, base_dir))


def reading_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements far outside their category's usual range of the day."""
    return alerts.reading_outliers(_readings(spark, base_dir))


def daily_trend_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's leading nouns with their reach and their rank the day before."""
    return alerts.daily_trend_report(_posts(spark, base_dir), _lexicon(spark, base_dir))


def apply_deletions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the feed's posts in a new table, without those that its deletion notices withdraw."""
    return deletions.StoredPosts(spark, new_work_dir(spark, "stored_posts")).merge(_posts(spark, base_dir))


# Trends -------------------------------------------------------------

def trend_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every noun's expected mentions in the coming hour, with a backtest over the last day."""
    return forecast.trend_forecast(_posts(spark, base_dir), _lexicon(spark, base_dir))


def hourly_top_noun_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour, the pairs of nouns that most English posts mention together."""
    return cooccurrence.hourly_top_noun_pairs(_posts(spark, base_dir), _lexicon(spark, base_dir))


def noun_cooccurrence_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected clusters of nouns that are often mentioned together."""
    return cooccurrence.noun_cooccurrence_components(_posts(spark, base_dir), _lexicon(spark, base_dir))


def post_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic of every English post, with the words that describe it."""
    return topics.post_topics(_posts(spark, base_dir))


def trend_starters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that mention nouns shortly before these break out."""
    return digest.trend_starters(_posts(spark, base_dir), _lexicon(spark, base_dir))


def trend_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each day's leading nouns, the one post that best stands for all that mention them."""
    return digest.trend_digest(_posts(spark, base_dir), _lexicon(spark, base_dir))


# Headlines and gauges -------------------------------------------------------------

def trending_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names and fixed phrases of several words in headlines, counted per hour."""
    return headlines.trending_phrases(read_table(spark, base_dir, "headlines"))


def context_tagger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Part-of-speech tags of all headline words, each in its context."""
    return tagging.context_tagger(read_table(spark, base_dir, "headlines"))


def reading_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The periods in which each gauge kept its level."""
    return gauges.reading_level_shifts(read_table(spark, base_dir, "gauge_lines"))


# Watching streams -------------------------------------------------------------

def publisher_silence_alarms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the topic; return an alarm for every silence of a service beyond its usual rhythm."""
    from tideline.streaming import watch

    return watch.run_silence_alarms(spark, base_dir, new_work_dir(spark, "silence_alarms"))


def deletion_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the feed; return how long the posts that deletion notices withdraw stayed up."""
    from tideline.streaming import watch

    out = new_work_dir(spark, "deletion_delays")
    watch.run_deletion_matches(spark, base_dir, out)
    return watch.deletion_delay_table(spark, out)
