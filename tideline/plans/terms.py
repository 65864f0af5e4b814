"""Text analysis of English posts: tokens, tags, term lists, polarity and
term counts over event-time windows.

The analysis replaces a remote language service with a lexicon and rules:
tokens are links, runs of letters and digits, and lone '#'; a token's tag is
the lexicon's, else ADJ for the endings ble/ful/ous/ive and NOUN otherwise;
a post's polarity is the mean lexicon score of its scored tokens.

Plans keep to two shuffles: one that removes redelivered copies (keyed by
message_id, which per-post aggregations then reuse) and one for the final
counts, which are pre-aggregated in every task so a trending term or a busy
window does not land on one task.  Spark broadcasts the lexicon where it is
small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.text import is_link_or_hash
from tideline.functions.time import utc_day, wall_time, window_start
from tideline.operators.heavy_hitters import frequent_items
from tideline.operators.windows import with_baseline
from tideline.operators.posts import (english_posts, noun_occurrences as _noun_rows, post_analysis,
                                      tag_tokens as _tag_tokens, term_occurrences)

SEOUL = "Asia/Seoul"


def tag_tokens(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every token occurrence of English posts with its tag and score."""
    toks = _tag_tokens(english_posts(posts).select("message_id", "text"), lexicon)
    return toks.select("message_id", "position", "token", "tag", "score")


def extract_terms(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per English post: nouns and adjectives in text order, repeats kept."""
    return post_analysis(posts, lexicon).select("message_id", "nouns", "adjs")


def sentiment_polarity(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per English post: mean score of scored tokens (0.0 if none) and their number."""
    return post_analysis(posts, lexicon).select("message_id", "polarity", "scored")


def analyze_text(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per English post: nouns, adjectives and polarity in one record."""
    return post_analysis(posts, lexicon).select("message_id", "nouns", "adjs", "polarity")


def tag_term_lists(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Exactly two rows per English post: ('NOUN', nouns) and ('ADJ', adjs)."""
    per_post = post_analysis(posts, lexicon)
    return per_post.select("message_id", "nouns", "adjs").unpivot(
        "message_id", ["nouns", "adjs"], "tag", "terms").select(
        "message_id", F.when(F.col("tag") == "nouns", F.lit("NOUN")).otherwise(F.lit("ADJ")).alias("tag"),
        "terms")


def noun_occurrences(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every countable noun occurrence (no '#', nothing starting with 'http')."""
    return _noun_rows(posts, lexicon).select("message_id", "publish_time", "position", "noun")


def unknown_word_counts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Words the lexicon lacks: occurrences and distinct posts per word."""
    toks = _tag_tokens(english_posts(posts).select("message_id", "text"), lexicon)
    unknown = toks.filter(~F.col("known") & ~is_link_or_hash(F.col("token")))
    per_post = unknown.groupBy("token", "message_id").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("token").agg(F.sum("n").alias("occurrences"),
                                         F.count(F.lit(1)).alias("posts"))


def term_counts(posts: DataFrame, lexicon: DataFrame, seconds: int = 30) -> DataFrame:
    """Occurrences per kind ('noun'/'adj'), epoch-aligned window and term."""
    occ = term_occurrences(posts, lexicon)
    return (occ.groupBy("kind", window_start(F.col("publish_time"), seconds).alias("window_start"), "term")
            .agg(F.count(F.lit(1)).alias("count")))


def trending_terms(posts: DataFrame, lexicon: DataFrame, seconds: int = 30, zone: str = SEOUL) -> DataFrame:
    """Term counts per 30-second window; ``date`` is the window start as
    wall time in ``zone``."""
    counts = term_counts(posts, lexicon, seconds)
    return counts.select("kind", wall_time(F.col("window_start"), zone).alias("date"), "term", "count")


def top_terms_per_window(posts: DataFrame, lexicon: DataFrame, k: int = 10, seconds: int = 30) -> DataFrame:
    """The k most frequent terms per kind and window (count desc, term asc).

    The rank filter lets Spark cut each window to k rows inside every task
    before the ranking shuffle.
    """
    counts = term_counts(posts, lexicon, seconds)
    w = Window.partitionBy("kind", "window_start").orderBy(F.col("count").desc(), F.col("term").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("kind", "window_start", F.col("rank").cast("int").alias("rank"), "term", "count")


def hourly_term_counts(posts: DataFrame, lexicon: DataFrame, seconds: int = 3600) -> DataFrame:
    """Per kind, hour and term: occurrences and distinct English posts."""
    occ = term_occurrences(posts, lexicon).withColumn(
        "window_start", window_start(F.col("publish_time"), seconds))
    per_post = occ.groupBy("kind", "window_start", "term", "message_id").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("kind", "window_start", "term").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("posts"))


def sliding_term_counts(posts: DataFrame, lexicon: DataFrame,
                        size: str = "5 minutes", slide: str = "30 seconds") -> DataFrame:
    """Noun occurrences per sliding window (each post falls in size/slide windows)."""
    return sliding_counts(_noun_rows(posts, lexicon), size, slide)


def sliding_counts(nouns: DataFrame, size: str, slide: str) -> DataFrame:
    """Occurrences per sliding window and noun; ``size`` is a multiple of ``slide``.

    Nouns are counted per slide first, and only these counts are spread over
    the windows that hold the slide.
    """
    slides = (nouns.groupBy(F.window("publish_time", slide).start.alias("slide_start"), "noun")
              .agg(F.count(F.lit(1)).alias("n")))
    return (slides.groupBy(F.window("slide_start", size, slide).alias("w"), "noun").agg(F.sum("n").alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "noun", "count"))


def window_sentiment(posts: DataFrame, lexicon: DataFrame, seconds: int = 30, zone: str = SEOUL) -> DataFrame:
    """Per window: English posts, posts with a scored token, mean polarity."""
    per_post = post_analysis(posts, lexicon)
    agg = (per_post.groupBy(window_start(F.col("publish_time"), seconds).alias("window_start"))
           .agg(F.count(F.lit(1)).alias("posts"),
                F.count(F.when(F.col("scored") > 0, 1)).alias("scored_posts"),
                F.avg("polarity").alias("avg_polarity")))
    return agg.select("window_start", wall_time(F.col("window_start"), zone).alias("date"),
                      "posts", "scored_posts", "avg_polarity")


def author_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per author and UTC day: English posts and their mean polarity."""
    per_post = post_analysis(posts, lexicon).filter(F.col("author_id").isNotNull())
    return (per_post.groupBy("author_id", utc_day(F.col("publish_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("posts"), F.avg("polarity").alias("avg_polarity")))


def sentiment_by_hashtag(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per declared hashtag (lower-cased): English posts and their mean polarity."""
    per_post = post_analysis(posts, lexicon, with_hashtags=True)
    tagged = per_post.select("polarity", F.explode(F.array_distinct("hashtags")).alias("hashtag"))
    return tagged.groupBy("hashtag").agg(F.count(F.lit(1)).alias("posts"),
                                         F.avg("polarity").alias("avg_polarity"))


def noun_window_counts(posts: DataFrame, lexicon: DataFrame, seconds: int = 30) -> DataFrame:
    """Noun occurrences per epoch-aligned window."""
    nouns = _noun_rows(posts, lexicon)
    return (nouns.groupBy(window_start(F.col("publish_time"), seconds).alias("window_start"), "noun")
            .agg(F.count(F.lit(1)).alias("count")))


def term_bursts(posts: DataFrame, lexicon: DataFrame, min_count: int = 5, factor: float = 3.0,
                history: int = 10, seconds: int = 30) -> DataFrame:
    """Nouns whose window count is at least ``min_count`` and ``factor`` times
    their mean count over the ``history`` windows just before (absent = 0)."""
    scored = with_baseline(noun_window_counts(posts, lexicon, seconds), "noun", "count", history, seconds)
    return (scored.filter((F.col("count") >= min_count) & (F.col("count") >= F.lit(factor) * F.col("baseline")))
            .select("window_start", "noun", "count", "baseline"))


def new_terms(posts: DataFrame, lexicon: DataFrame, seconds: int = 30) -> DataFrame:
    """Each noun once, at its first window, with its count there."""
    return first_windows(noun_window_counts(posts, lexicon, seconds))


def first_windows(counts: DataFrame) -> DataFrame:
    """Of counts per ``noun`` and ``window_start``, each noun's earliest window and its count."""
    first = counts.groupBy("noun").agg(
        F.min_by(F.struct("window_start", "count"), F.col("window_start")).alias("f"))
    return first.select("noun", F.col("f.window_start").alias("first_window"),
                        F.col("f.count").alias("first_count"))


def approx_term_counts(posts: DataFrame, lexicon: DataFrame, share: float = 0.01,
                       eps: float = 0.001, seconds: int = 3600) -> DataFrame:
    """Heavy-hitter nouns per hour with estimated counts, in bounded memory.

    Each hour has a sketch of fixed size (see
    ``tideline.operators.heavy_hitters``) whose estimates are within half of
    eps * M of the true count, M being the hour's noun occurrences (counted
    exactly).  Reported: every noun whose estimate reaches
    (share - eps / 2) * M, which holds every noun with at least share * M
    occurrences and none with fewer than (share - eps) * M.
    """
    nouns = _noun_rows(posts, lexicon).select(
        window_start(F.col("publish_time"), seconds).alias("window_start"), "noun")
    totals = nouns.groupBy("window_start").agg(F.count(F.lit(1)).alias("_m"))
    candidates = frequent_items(nouns, ["window_start"], "noun", eps / 2)
    threshold = F.lit(float(share) - float(eps) / 2) * F.col("_m")
    return (candidates.join(totals, "window_start")
            .filter(F.col("n") >= threshold)
            .select("window_start", "noun", F.col("n").cast("double").alias("est_count")))
