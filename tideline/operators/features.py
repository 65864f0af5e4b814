"""Text features for the learned models: hashed word and character n-gram
counts, built with column expressions (no Python per row)."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{N}]+"


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def char_ngrams(word_list: Column, n: int) -> Column:
    """Character n-grams of every word padded with spaces (' ab', 'abc', 'bc ')."""
    def grams(w):
        padded = F.concat(F.lit(" "), w, F.lit(" "))
        count = F.greatest(F.length(padded) - F.lit(n - 1), F.lit(1))
        return F.transform(F.sequence(F.lit(1), count), lambda i: F.substring(padded, i, n))
    return F.flatten(F.transform(word_list, grams))


def text_terms(text: Column, ngram: int = 3) -> Column:
    """Word tokens (prefixed 'w:') and character n-grams (prefixed 'c:')."""
    ws = words(text)
    return F.concat(F.transform(ws, lambda w: F.concat(F.lit("w:"), w)),
                    F.transform(char_ngrams(ws, ngram), lambda g: F.concat(F.lit("c:"), g)))


def suffix_terms(word: Column, longest: int = 4) -> Column:
    """Endings of a word (last 1..longest characters), its length bucket and
    its first character class, as feature terms."""
    endings = [F.concat(F.lit(f"s{k}:"), F.substring(F.concat(F.lit("^"), word), -k, k))
               for k in range(1, longest + 1)]
    length = F.concat(F.lit("len:"), F.least(F.length(word), F.lit(12)).cast("string"))
    digits = F.concat(F.lit("digit:"), word.rlike("^[0-9]+$").cast("string"))
    return F.array(*endings, length, digits)


def hashed(df: DataFrame, terms_col: str, out: str = "features", num_features: int = 1 << 18) -> DataFrame:
    return HashingTF(inputCol=terms_col, outputCol=out, numFeatures=num_features).transform(df)


def fold_of(key: Column, folds: int = 2, seed: int = 7) -> Column:
    """A stable fold number in [0, folds) from the key."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(folds)).cast("int")
