"""Property check of the text casts against a plain-Python statement of the rules."""

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from autotrove.functions.casts import to_decimal, to_integer

ALPHABET = "0123456789 +-.eE\tx "


def expected_int(text):
    if text is None:
        return None
    s = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def expected_decimal(text):
    if text is None:
        return None
    s = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", s):
        return None
    v = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal(10) ** 16 else None


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=1, max_size=400))
def test_casts_follow_the_stated_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(to_integer(F.col("v")).alias("i"), to_decimal(F.col("v")).alias("d")).collect()
    for v, r in zip(values, rows):
        assert r.i == expected_int(v), v
        assert r.d == expected_decimal(v), v
