"""The as-of join against a brute-force answer on generated timelines."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.operators.temporal import asof_join

KEYS = st.sampled_from(["a", "b", None])
DAYS = st.one_of(st.none(), st.integers(0, 6))
LEFT = st.lists(st.tuples(KEYS, DAYS), max_size=12)
# Right rows carry a unique id, used to break ties between equal times.
RIGHT = st.lists(st.tuples(KEYS, DAYS), max_size=12)

D0 = dt.date(2024, 1, 1)


def _day(n):
    return None if n is None else D0 + dt.timedelta(days=n)


def _brute(left, right, direction, strict):
    out = []
    for i, (k, t) in enumerate(left):
        best = None
        for j, (rk, rt) in enumerate(right):
            if k is None or t is None or rk != k or rt is None:
                continue
            ok = (rt < t if strict else rt <= t) if direction == "backward" else rt >= t
            if not ok:
                continue
            cand = (rt, j)
            if best is None or (direction == "backward" and cand > best) or (direction == "forward" and cand < best):
                best = cand
        out.append((i, None if best is None else best[1]))
    return sorted(out)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=LEFT, right=RIGHT, mode=st.sampled_from([("backward", False), ("backward", True), ("forward", False)]))
def test_asof_matches_brute_force(spark, left, right, mode):
    direction, strict = mode
    lschema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("k", T.StringType()),
                            T.StructField("t", T.DateType())])
    rschema = T.StructType([T.StructField("j", T.IntegerType()), T.StructField("k", T.StringType()),
                            T.StructField("t", T.DateType())])
    ldf = spark.createDataFrame([(i, k, _day(t)) for i, (k, t) in enumerate(left)], lschema)
    rdf = spark.createDataFrame([(j, k, _day(t)) for j, (k, t) in enumerate(right)], rschema)
    got = asof_join(ldf, rdf, "k", "k", "t", "t", [F.col("j")], direction=direction, strict=strict,
                    right_order=[F.col("j")])
    rows = sorted((r.i, None if r.match is None else r.match.j) for r in got.collect())
    assert rows == _brute(left, right, direction, strict)
