"""Column rules against plain-Python statements of the same rules, on random tricky text."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mercato.functions import clean_city, to_count, to_money, to_time

# Java's \s: ASCII white space only.
WS = "[ \t\n\x0b\f\r]"
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
PLAIN = "aaaaaeeeeiiiiooooouuuucn"
CITY_ALPHABET = "abcSÃoÓçé -,.()*º°ª³£`´’'&;%2634abpos#9\r\n" + " "


def python_clean_city(s):
    if s is None:
        return None
    s = s.lower()
    s = re.sub(r"%26apos%3b|&apos;|&#39;", "'", s)
    s = re.sub(r"%[0-9a-f]{2}|&[a-z]+;|\.{2,}", "", s)
    s = re.sub("[`´’]", "'", s)
    s = re.sub("[£³ºª°*]", "", s)
    s = s.translate(str.maketrans(ACCENTED, PLAIN))
    s = re.sub("[0-9]", "", s)
    s = re.sub(r"[,(\-].*", "", s, flags=re.S)
    s = re.sub(WS + "+", " ", s)
    s = re.sub("^[^a-z]+", "", s).strip(" ")
    return s or None


def _trim(s):
    return re.sub(r"^[\s ]+|[\s ]+$", "", s)


def python_money(s, places=2, digits=18):
    if s is None:
        return None
    t = _trim(s)
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t):
        return None
    try:
        v = Decimal(t).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** (digits - places) else None


def python_time(s):
    if s is None:
        return None
    t = _trim(re.sub(r"[\x00-\x1f\x7f-\x9f​﻿­]", "", s))
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2}))?", t)
    if not m:
        return None
    y, mo, d, h, mi, se = (int(x) if x is not None else 0 for x in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, se)
    except ValueError:
        return None


def _spark(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr).collect()]


SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=CITY_ALPHABET, max_size=25)), min_size=50, max_size=50))
def test_clean_city_matches_python(spark, values):
    assert _spark(spark, clean_city("s"), values) == [python_clean_city(v) for v in values]


NUMBER_TEXT = st.one_of(
    st.none(),
    st.from_regex(r"\A[  ]?-?[0-9]{1,20}(\.[0-9]{1,6})?[ \r]?\Z"),
    st.sampled_from(["12,50", "NaN", "", "1e3", ".5", "5.", "n/a", "--1", "1000", "99.995", "-0.005"]),
)


@SETTINGS
@given(st.lists(NUMBER_TEXT, min_size=50, max_size=50))
def test_money_and_count_match_python(spark, values):
    assert _spark(spark, to_money("s"), values) == [python_money(v) for v in values]
    assert _spark(spark, to_count("s", 3), values) == [python_money(v, 0, 3) for v in values]


TIME_TEXT = st.one_of(
    st.none(),
    st.builds(
        lambda y, mo, d, h, mi, se, sep, pre, post: f"{pre}{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{se:02d}{post}",
        st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
        st.integers(0, 61), st.integers(0, 61), st.sampled_from([" ", "T", "  ", "/"]),
        st.sampled_from(["", " ", "​", " "]), st.sampled_from(["", "\r", " ", "\r\n"]),
    ),
    st.sampled_from(["2017-10-18", "2017", "18/10/2017 10:00", "", "2017-02-29 10:00:00", "2016-02-29"]),
)


@SETTINGS
@given(st.lists(TIME_TEXT, min_size=50, max_size=50))
def test_time_rule_matches_python(spark, values):
    assert _spark(spark, to_time("s"), values) == [python_time(v) for v in values]
