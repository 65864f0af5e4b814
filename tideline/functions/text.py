"""Text expressions: case mapping, tokens and the suffix rule for tags.

Case mapping is Spark's ``upper``/``lower``: full Unicode mappings with no
locale (``ß`` upper-cases to ``SS``, ``ǅ`` to ``Ǆ``), nothing trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a link (http:// or https:// plus the following non-space
# characters), a run of Unicode letters and digits, or a single '#'.  Every
# other character only separates tokens.
TOKEN_PATTERN = r"https?://\S+|[\p{L}\p{N}]+|#"
# Unknown words with these endings are tagged as adjectives.
ADJECTIVE_SUFFIXES = ("ble", "ful", "ous", "ive")
ADJECTIVE_SUFFIX_PATTERN = "(" + "|".join(ADJECTIVE_SUFFIXES) + ")$"


def fold_upper(text: Column) -> Column:
    return F.upper(text)


def fold_lower(text: Column) -> Column:
    return F.lower(text)


def tokens(text: Column) -> Column:
    """Tokens of ``text`` in order, as an array (null for null text)."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def rule_tag(token: Column) -> Column:
    """Tag of a word the lexicon lacks: ADJ for adjective endings, else NOUN."""
    return F.when(token.rlike(ADJECTIVE_SUFFIX_PATTERN), F.lit("ADJ")).otherwise(F.lit("NOUN"))


def is_noise_noun(token: Column) -> Column:
    """A lone '#' or anything starting with 'http' (links, but also 'httpd')."""
    return (token == F.lit("#")) | token.startswith("http")


def is_link_or_hash(token: Column) -> Column:
    return (token == F.lit("#")) | token.rlike(r"^https?://")
