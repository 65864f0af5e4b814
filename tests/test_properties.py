"""Results do not depend on how the input is partitioned or ordered.

Double-precision sums may differ in the last bits with the order of
addition, so values are compared with a relative tolerance.
"""

import pytest
from tideline.plans import  terms
from tideline.sources import read_table


def test_trending_counts_do_not_depend_on_partitioning(spark, sf001):
    posts, lex = read_table(spark, sf001, "posts"), read_table(spark, sf001, "lexicon")
    a = sorted(tuple(r) for r in terms.trending_terms(posts, lex).collect())
    b = sorted(tuple(r) for r in terms.trending_terms(posts.repartition(5, "author_id"), lex).collect())
    assert a == b
