"""Typing rules against plain-Python statements of them, on generated text."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions import cleaning as C

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def int_rule(s):
    if s is None:
        return None
    m = re.fullmatch(r"[ \t\n\r\f\v]*([+-]?[0-9]+)(\.[0-9]+)?[ \t\n\r\f\v]*", s)
    if not m:
        return None
    v = int(m.group(1))
    return v if INT_MIN <= v <= INT_MAX else None


def date_rule(s):
    if s is None:
        return None
    if "-" in s:
        m = re.fullmatch(r"([0-9]{2})-([0-9]{2})-([0-9]{4})", s)
        d, mo, y = (m.groups() if m else (None, None, None))
    else:
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", s)
        mo, d, y = (m.groups() if m else (None, None, None))
    if not m:
        return None
    try:
        return dt.date(int(y), int(mo), int(d))
    except ValueError:
        return None


digits = st.text("0123456789", min_size=1, max_size=12)
numbers = st.builds(
    lambda pad1, sign, a, frac, pad2: f"{pad1}{sign}{a}{frac}{pad2}",
    st.sampled_from(["", " ", "  ", "\t"]),
    st.sampled_from(["", "-", "+"]),
    digits,
    st.one_of(st.just(""), st.builds(lambda f: "." + f, digits), st.just("."), st.just(",5")),
    st.sampled_from(["", " ", "x"]),
)
dates = st.builds(
    lambda a, sep, b, y, pad: f"{pad}{a}{sep}{b}{sep}{y}",
    st.integers(0, 40).map(lambda n: str(n) if n % 3 else f"{n:02d}"),
    st.sampled_from(["-", "/", "."]),
    st.integers(0, 14).map(lambda n: str(n) if n % 2 else f"{n:02d}"),
    st.sampled_from(["2023", "2024", "23", "0000", "20245"]),
    st.sampled_from(["", "", "", " "]),
)


def _spark_values(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(numbers, st.text(max_size=6), st.none()), min_size=50, max_size=120))
def test_parse_int_matches_rule(spark, values):
    assert _spark_values(spark, values, C.parse_int) == [int_rule(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(dates, st.text(max_size=10), st.none()), min_size=50, max_size=120))
def test_parse_date_matches_rule(spark, values):
    assert _spark_values(spark, values, C.parse_sale_date) == [date_rule(v) for v in values]


keys = st.one_of(st.none(), st.integers(1, 12))
rows = st.tuples(keys, st.one_of(st.none(), st.sampled_from(["a", "b", " a", ""])))


def upsert_model(target, source):
    """A batch replaces matched rows, inserts new keys, appends NULL keys."""
    src_keys = {k for k, _ in source if k is not None}
    kept = [r for r in target if r[0] is None or r[0] not in src_keys]
    return kept + list(source)


D0, RUN = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
vals = st.one_of(st.none(), st.sampled_from(["x", "y"]))
hist_rows = st.tuples(st.one_of(st.none(), st.integers(1, 6)), vals, st.integers(1, 3), st.booleans())
snap_rows = st.tuples(st.one_of(st.none(), st.integers(1, 8)), vals, st.integers(1, 3))


def scd2_model(history, snapshot, null_safe):
    def differs(a, b):
        if null_safe:
            return a != b
        return a is not None and b is not None and a != b

    snap = {s[0]: s for s in snapshot if s[0] is not None}
    out = []
    for k, c, q, start, end, active in history:
        s = snap.get(k) if (active and k is not None) else None
        if s is not None and (differs(c, s[1]) or differs(q, s[2])):
            out.append((k, c, q, start, RUN, False))
        else:
            out.append((k, c, q, start, end, active))
    kept = {r[0] for r in out if r[5] and r[0] is not None}
    out += [(k, c, q, RUN, None, True) for k, c, q in snapshot if k is None or k not in kept]
    return out


intervals = st.tuples(
    st.integers(1, 3),
    st.integers(0, 6),
    st.one_of(st.none(), st.integers(0, 6)),
    st.booleans(),
)


def integrity_model(rows):
    out = {}
    by_id = {}
    for k, s, e, active in rows:
        by_id.setdefault(k, []).append((s, e, active))
    for k, vs in by_id.items():
        def days(s, e):
            return set(range(s, 10 if e is None else e))
        pairs = sum(
            1 for i in range(len(vs)) for j in range(i + 1, len(vs)) if days(vs[i][0], vs[i][1]) & days(vs[j][0], vs[j][1])
        )
        active = sum(v[2] for v in vs)
        open_ = sum(v[1] is None for v in vs)
        empty = sum(v[1] is not None and v[0] == v[1] for v in vs)
        if active != 1 or open_ != active or pairs > 0 or empty > 0:
            out[k] = (len(vs), active, open_, empty, pairs)
    return out
