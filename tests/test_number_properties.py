"""Number parsing compared with Python on generated text."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tideline.functions.delimited import parse_double, parse_int32

TEXT = st.text(alphabet="0123456789+-.eEfFdD xaNIinty\t", min_size=0, max_size=10)


def python_int32(s: str):
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -2 ** 31 <= v < 2 ** 31 else None


def python_double(s: str):
    if s in ("NaN", "Infinity", "+Infinity", "-Infinity"):
        return float(s.replace("Infinity", "inf"))
    body = s.strip(" \t\n\r\f\v")
    if body[-1:] in ("f", "F", "d", "D"):
        body = body[:-1]
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", body):
        return None
    return float(body)


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_parsers_agree_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", parse_int32(F.col("s")).alias("i"), parse_double(F.col("s")).alias("d")).collect()
    for r in rows:
        assert r.i == python_int32(r.s), r.s
        want = python_double(r.s)
        if want is None or r.d is None:
            assert r.d == want, r.s
        elif math.isnan(want):
            assert math.isnan(r.d), r.s
        else:
            assert r.d == want, r.s
