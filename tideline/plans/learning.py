"""Learned replacements for the remote language service.

Models are MLlib estimators trained on the cluster (one distributed pass per
model for Naive Bayes).  Labelled rows are predicted by cross-fitting: the
rows are split into folds by a hash of their id, and each fold is predicted
by a model trained on the other folds, so no reported prediction comes from
a model that saw that row's label.  Rows without a label are predicted by
the first fold's model.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.text import is_link_or_hash, rule_tag
from tideline.operators.features import fold_of, hashed, suffix_terms, text_terms
from tideline.operators.posts import english_posts, post_analysis, readable_posts, tag_tokens
from tideline.plans.labels import label_consensus
from tideline.sinks.tables import store_rows

LANGUAGES = ("en", "es", "fr", "de", "ja", "ko")


def naive_bayes(smoothing: float = 1.0):
    return NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")


def cross_fit_predict(rows: DataFrame, label_col: str, id_col: str, folds: int = 2,
                      estimator=None) -> DataFrame:
    """Add ``prediction_label`` to ``rows`` (which hold ``features``).

    ``label_col`` is a string label, null for unlabelled rows; the
    estimator (default multinomial Naive Bayes) reads ``features`` and
    ``label``.
    """
    from tideline.session import checkpoint_root

    estimator = estimator or naive_bayes()
    checkpoint_root(rows.sparkSession)
    # Every fit and prediction pass reads the same features: compute them
    # once into the shared checkpoint folder.
    rows = rows.checkpoint(eager=True)
    labelled = rows.filter(F.col(label_col).isNotNull())
    indexer = StringIndexer(inputCol=label_col, outputCol="label", handleInvalid="keep").fit(labelled)
    rows = rows.withColumn("_fold", fold_of(F.col(id_col), folds))
    parts = []
    for k in range(folds):
        train = indexer.transform(labelled.withColumn("_fold", fold_of(F.col(id_col), folds))
                                  .filter(F.col("_fold") != k))
        model = estimator.copy().fit(train)
        target = rows.filter(F.col("_fold") == k) if k else rows.filter(
            (F.col("_fold") == k) | F.col(label_col).isNull())
        if k:
            target = target.filter(F.col(label_col).isNotNull())
        parts.append(model.transform(target))
    predicted = parts[0]
    for p in parts[1:]:
        predicted = predicted.unionByName(p)
    back = IndexToString(inputCol="prediction", outputCol="prediction_label", labels=indexer.labelsArray[0])
    return back.transform(predicted).drop("_fold", "rawPrediction", "probability", "prediction")


def language_identification(posts: DataFrame, folds: int = 2) -> DataFrame:
    """Per readable message: its usable declared language (or null) and a
    predicted language learned from text (word and character 3-gram counts)."""
    df = (readable_posts(posts).select("message_id", "text", "lang").dropDuplicates(["message_id"]))
    declared = F.when(F.col("lang").isin(*LANGUAGES), F.col("lang"))
    df = df.select("message_id", declared.alias("declared"), text_terms(F.col("text")).alias("terms"))
    df = hashed(df, "terms")
    out = cross_fit_predict(df, "declared", "message_id", folds)
    return out.select("message_id", "declared", F.col("prediction_label").alias("predicted"))


def sentiment_model(posts: DataFrame, labels: DataFrame, lexicon: DataFrame, folds: int = 2,
                    max_depth: int = 3) -> DataFrame:
    """Per English post: a polarity class in {-1, 0, 1}.

    Training labels are the raters' consensus; features are the post's
    lexicon polarity, its number of scored tokens and their share of the
    tokens.  A shallow decision tree learns where the class boundaries lie
    on those scores.
    """
    per_post = post_analysis(posts, lexicon).select(
        "message_id", "polarity", "scored",
        (F.col("scored") / F.greatest(F.size("nouns") + F.size("adjs"), F.lit(1))).alias("scored_share"))
    consensus = label_consensus(labels).filter(F.col("label").isNotNull()).select(
        "message_id", F.col("label").cast("string").alias("label_text"))
    df = per_post.join(consensus, "message_id", "left")
    df = VectorAssembler(inputCols=["polarity", "scored", "scored_share"], outputCol="features").transform(df)
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=max_depth, seed=11)
    out = cross_fit_predict(df, "label_text", "message_id", folds, tree)
    return out.select("message_id", F.col("prediction_label").cast("int").alias("predicted"))


def unknown_word_tagger(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Tag the words of English posts that the lexicon lacks, with a model
    of word endings learned from the lexicon.

    One row per unknown word: the learned tag, the suffix-rule tag for
    comparison, and the word's occurrences in English posts.
    """
    train = lexicon.select(F.col("word"), F.col("tag"), suffix_terms(F.col("word")).alias("terms"))
    train = hashed(train, "terms", num_features=1 << 16)
    indexer = StringIndexer(inputCol="tag", outputCol="label").fit(train)
    model = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial").fit(
        indexer.transform(train))
    toks = tag_tokens(english_posts(posts).select("message_id", "text"), lexicon)
    unknown = (toks.filter(~F.col("known") & ~is_link_or_hash(F.col("token")))
               .groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")))
    feats = hashed(unknown.withColumn("terms", suffix_terms(F.col("token"))), "terms", num_features=1 << 16)
    tagged = IndexToString(inputCol="prediction", outputCol="tag", labels=indexer.labelsArray[0]).transform(
        model.transform(feats))
    return tagged.select("token", "tag", rule_tag(F.col("token")).alias("rule_tag"), "occurrences")


def lexicon_polarity_propagation(spark: SparkSession, posts: DataFrame, lexicon: DataFrame,
                                 tolerance: float = 1e-4, most_rounds: int = 1000) -> DataFrame:
    """Extend lexicon scores to unscored words through the posts they share.

    Each round scores every post as the mean score of its scored words, then
    scores each word the lexicon leaves unscored as the mean score of the
    scored posts containing it; lexicon scores stay fixed.  Rounds repeat
    until no word moves by more than ``tolerance``; scores that have not
    settled after ``most_rounds`` are an error.
    Words meet through posts (a word-post table), so no word pairs are
    formed.  What the lexicon's words add to a post never changes and is
    summed up once.  Each round's scores are checkpointed to cut the lineage.

    Returns word, score, source ('lexicon' or 'propagated'), posts.
    """
    from tideline.session import checkpoint_root, new_work_dir

    checkpoint_root(spark)
    toks = tag_tokens(english_posts(posts).select("message_id", "text"), lexicon)
    words = (toks.filter(~is_link_or_hash(F.col("token")))
             .select("message_id", F.col("token").alias("word"), F.col("score").alias("fixed")).distinct())
    links = store_rows(words, new_work_dir(spark, "word-posts"))
    post = Window.partitionBy("message_id")
    unscored = store_rows(
        links.select("message_id", "word", "fixed", F.coalesce(F.sum("fixed").over(post), F.lit(0.0)).alias("fixed_sum"),
                     F.count("fixed").over(post).alias("fixed_count")).filter(F.col("fixed").isNull()).drop("fixed"),
        new_work_dir(spark, "unscored-word-posts"))
    scores = spark.createDataFrame([], "word string, score double")
    for _ in range(most_rounds):
        scores = spread_scores(unscored, scores).checkpoint(eager=True)
        moved = scores.agg(F.max(F.abs(F.col("score") - F.coalesce(F.col("old"), F.lit(0.0)))).alias("m")).first()["m"]
        if moved is None or moved <= tolerance:
            break
    else:
        raise RuntimeError(f"polarity scores still move by {moved} after {most_rounds} rounds")
    counts = links.groupBy("word").agg(F.count(F.lit(1)).alias("posts"))
    fixed = lexicon.filter(F.col("score").isNotNull()).select("word", "score", F.lit("lexicon").alias("source"))
    return (fixed.unionByName(scores.select("word", "score", F.lit("propagated").alias("source")))
            .join(counts, "word", "left")
            .select("word", "score", "source", F.coalesce(F.col("posts"), F.lit(0)).alias("posts")))


def spread_scores(unscored: DataFrame, scores: DataFrame) -> DataFrame:
    """One round: the next score of every word that shares a post with a scored word, and its old one.

    ``unscored`` has a row per post and word without a lexicon score, with the
    sum and number of the post's lexicon scores.  It is the larger table and
    stays where it is: only ``scores``, a row per word, may be sent to all tasks.
    """
    post = Window.partitionBy("message_id")
    total = F.col("fixed_sum") + F.coalesce(F.sum("score").over(post), F.lit(0.0))
    scored = F.col("fixed_count") + F.count("score").over(post)
    posts = unscored.join(scores.select("word", "score"), "word", "left").select(
        "word", "score", total.alias("total"), scored.alias("scored"))
    return (posts.filter("scored > 0").groupBy("word")
            .agg(F.avg(F.col("total") / F.col("scored")).alias("next"), F.max("score").alias("old"))
            .select("word", F.col("next").alias("score"), "old"))
