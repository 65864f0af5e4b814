"""Reading the post feed: validation, English posts, tokens and tags.

A feed message is a row of ``posts``; rows sharing ``message_id`` are copies
of one message (broker redeliveries), so every job counts a message once.
Deduplication happens after the payload is reduced to the few columns a job
needs, so the shuffle carries no raw payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions import payload as P
from tideline.functions.text import fold_lower, rule_tag, tokens

# Refusal reasons, in the order they are checked.
REJECT_REASONS = ("bad_json", "no_text", "text_not_string", "no_lang",
                  "lang_not_string", "not_english")


def evaluate_once(df: DataFrame, name: str, expr) -> DataFrame:
    """Add column ``name`` computed once per row.

    Catalyst substitutes projected expressions into later filters, so an
    expensive expression (a JSON parse) referenced by several predicates
    would run once per reference.  A one-element ``explode`` is a generator
    whose output is a plain attribute, so the expression runs exactly once.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def read_payloads(posts: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``obj`` (the payload object as VARIANT) and ``readable`` (one JSON
    object and nothing else)."""
    wrapped = evaluate_once(posts, "_wrapped", P.parse_wrapped(F.col(payload_col)))
    return (wrapped
            .withColumn("obj", P.object_of(F.col("_wrapped")))
            .withColumn("readable", P.is_single_object(F.col(payload_col), F.col("_wrapped")))
            .drop("_wrapped"))


def classify_posts(posts: DataFrame, language: str = "en") -> DataFrame:
    """Add the typed fields and the refusal reason of every feed row.

    Adds ``text`` (the JSON string, as written), ``lang`` (the JSON string or
    null), ``text_type``/``lang_type`` and ``reason``: null for a readable
    post in ``language``, else the first failed check of ``REJECT_REASONS``.
    """
    df = read_payloads(posts)
    fields = F.struct(P.field(F.col("obj"), "$.text").alias("_text"),
                      P.field(F.col("obj"), "$.lang").alias("_lang"))
    df = evaluate_once(df, "_fields", fields)
    df = (df.withColumn("text_type", P.type_of(F.col("_fields._text")))
            .withColumn("lang_type", P.type_of(F.col("_fields._lang"))))
    is_string_text = F.col("text_type") == F.lit("STRING")
    is_string_lang = F.col("lang_type") == F.lit("STRING")
    df = (df.withColumn("text", F.when(is_string_text, F.try_variant_get("_fields._text", "$", "string")))
            .withColumn("lang", F.when(is_string_lang, F.try_variant_get("_fields._lang", "$", "string"))))
    missing_text = F.col("text_type").isNull() | (F.col("text_type") == F.lit("VOID"))
    missing_lang = F.col("lang_type").isNull() | (F.col("lang_type") == F.lit("VOID"))
    reason = (F.when(~F.col("readable"), F.lit("bad_json"))
              .when(missing_text, F.lit("no_text"))
              .when(~is_string_text, F.lit("text_not_string"))
              .when(missing_lang, F.lit("no_lang"))
              .when(~is_string_lang, F.lit("lang_not_string"))
              .when(F.col("lang") != F.lit(language), F.lit("not_english")))
    return df.withColumn("reason", reason).drop("_fields")


def readable_posts(posts: DataFrame) -> DataFrame:
    """Messages whose payload is one object with a string ``text``, any lang.

    One row per message_id: message_id, publish_time, author_id, text (as
    written), lang (string or null) and obj.
    """
    df = classify_posts(posts)
    df = df.filter(F.col("readable") & (F.col("text_type") == F.lit("STRING")))
    return df.select("message_id", "publish_time", "author_id", "text", "lang", "obj")


def english_posts(posts: DataFrame, language: str = "en", with_hashtags: bool = False) -> DataFrame:
    """Distinct English posts: message_id, publish_time, author_id and the
    lower-cased text (plus lower-cased declared hashtags on request)."""
    df = classify_posts(posts, language).filter(F.col("reason").isNull())
    cols = [F.col("message_id"), F.col("publish_time"), F.col("author_id"),
            fold_lower(F.col("text")).alias("text")]
    if with_hashtags:
        tags = P.string_items(F.col("obj"), "$.entities.hashtags", "$.text")
        cols.append(F.transform(tags, lambda t: F.lower(t)).alias("hashtags"))
    return df.select(*cols).dropDuplicates(["message_id"])


def lexicon_table(lexicon: DataFrame) -> DataFrame:
    """The lexicon as (word, lex_tag, lex_score)."""
    return lexicon.select(F.col("word"), F.col("tag").alias("lex_tag"), F.col("score").alias("lex_score"))


def tag_tokens(posts_with_text: DataFrame, lexicon: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per token occurrence: position (0-based), token, tag, score
    and known (the lexicon has the word).

    Tag is the lexicon's tag for an equal word, else the suffix rule; score
    is the lexicon score (null when unknown or unscored).  With
    ``keep_empty`` a post without tokens keeps one row with null token, so
    per-post aggregates still see it.  All other columns are carried along.
    """
    other = [c for c in posts_with_text.columns if c != "text"]
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = posts_with_text.select(*other, explode(tokens(F.col("text"))).alias("position", "token"))
    joined = exploded.join(lexicon_table(lexicon), F.col("token") == F.col("word"), "left")
    tag = F.when(F.col("token").isNotNull(), F.coalesce(F.col("lex_tag"), rule_tag(F.col("token"))))
    return joined.select(*other, F.col("position").cast("int").alias("position"), "token",
                         tag.alias("tag"), F.col("lex_score").alias("score"),
                         F.col("lex_tag").isNotNull().alias("known"))


def ordered_terms(tag: str):
    """Aggregate: the tokens with ``tag`` in text order, repeats kept."""
    picked = F.collect_list(F.when(F.col("tag") == F.lit(tag), F.struct("position", "token")))
    return F.transform(F.sort_array(picked), lambda s: s["token"])


def post_analysis(posts: DataFrame, lexicon: DataFrame, with_hashtags: bool = False) -> DataFrame:
    """Per English post: nouns, adjs (ordered, repeats kept, never null),
    scored (token occurrences with a score) and polarity (their mean score,
    0.0 when none), plus message_id, publish_time and author_id."""
    english = english_posts(posts, with_hashtags=with_hashtags)
    toks = tag_tokens(english, lexicon, keep_empty=True)
    keys = ["message_id"]
    carried = [F.first("publish_time").alias("publish_time"), F.first("author_id").alias("author_id")]
    if with_hashtags:
        carried.append(F.first("hashtags").alias("hashtags"))
    return (toks.groupBy(*keys)
            .agg(*carried,
                 ordered_terms("NOUN").alias("nouns"),
                 ordered_terms("ADJ").alias("adjs"),
                 F.count("score").cast("int").alias("scored"),
                 F.coalesce(F.avg("score"), F.lit(0.0)).alias("polarity")))


def term_occurrences(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Countable terms of English posts, one row per occurrence.

    ``kind`` is 'noun' or 'adj'; nouns that are a lone '#' or start with
    'http' are dropped (adjectives are kept as they are).
    """
    from tideline.functions.text import is_noise_noun

    toks = tag_tokens(english_posts(posts), lexicon)
    kind = (F.when(F.col("tag") == F.lit("NOUN"), F.lit("noun"))
            .when(F.col("tag") == F.lit("ADJ"), F.lit("adj")))
    keep = (F.col("kind") == F.lit("adj")) | ((F.col("kind") == F.lit("noun")) & ~is_noise_noun(F.col("token")))
    return (toks.withColumn("kind", kind).filter(keep)
            .select("message_id", "publish_time", "author_id", "position", "kind",
                    F.col("token").alias("term")))


def noun_occurrences(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Noun occurrences of English posts after dropping '#' and 'http...'."""
    return (term_occurrences(posts, lexicon).filter(F.col("kind") == F.lit("noun"))
            .select("message_id", "publish_time", "author_id", "position", F.col("term").alias("noun")))


def post_nouns(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per English post: message_id, publish_time, author_id and its countable
    nouns in text order, repeats kept (an empty array when it has none)."""
    from tideline.functions.text import is_noise_noun

    return post_analysis(posts, lexicon).select(
        "message_id", "publish_time", "author_id", F.filter("nouns", lambda noun: ~is_noise_noun(noun)).alias("nouns"))
