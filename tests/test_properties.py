"""Property tests: the column parsers agree with plain Python definitions on generated text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pingsmith.functions import columns as C

ALPHABET = st.sampled_from(list("0123456789+-. eE_xn/aT|,\t") + ["٣", "१", "é"])
TEXT = st.one_of(st.none(), st.text(ALPHABET, max_size=24), st.integers(-(2**70), 2**70).map(str))
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def python_int(x):
    if x is None:
        return None
    t = x.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def python_strict_bool(x):
    if x is None:
        return None
    t = x.strip(" ").lower()
    return True if t in ("true", "t", "yes", "y", "1") else False if t in ("false", "f", "no", "n", "0") else None


@SETTINGS
@given(st.lists(TEXT, min_size=50, max_size=300))
def test_parsers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    rows = df.select(
        "x",
        C.lenient_int(F.col("x")).alias("i"),
        C.strict_bool(F.col("x")).alias("b"),
        C.truthy(F.col("x")).alias("t"),
        C.first_token(F.col("x")).alias("f"),
    ).collect()
    for r in rows:
        x = r["x"]
        assert r["i"] == python_int(x), x
        assert r["b"] == python_strict_bool(x), x
        assert r["t"] == bool(x), x
        assert r["f"] == (None if x is None else x.split("|")[0]), x


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["g", "y", None]), st.sampled_from(["urlbar", "bar"]), st.one_of(st.none(), st.integers(-5, 50))), max_size=8))
def test_search_entries_last_wins(spark, entries):
    df = spark.createDataFrame([(entries,)], "sc array<struct<engine:string,source:string,count:bigint>>")
    got = [tuple(e) for e in df.select(C.search_entries(F.col("sc")).alias("e")).first()["e"]]
    last = {}
    for i, (e, s, c) in enumerate(entries):
        last[(e, s)] = (i, c)
    expected = [(e, s, c if c is not None else 0) for (e, s), (i, c) in sorted(last.items(), key=lambda kv: kv[1][0])]
    assert got == expected
