"""Column rules: conversions, city repair, display format and state names."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from mercato.functions import clean_city, display_city, expand_state, to_coordinate, to_count, to_date, to_money, to_time

CITY_CASES = [
    (None, None),
    ("", None),
    ("São Paulo", "sao paulo"),
    ("sa£o paulo", "sao paulo"),
    ("sao  paulo ", "sao paulo"),
    ("...arraial do cabo", "arraial do cabo"),
    ("* cidade", "cidade"),
    ("4º centenario", "centenario"),
    ("rio de janeiro, rj", "rio de janeiro"),
    ("jacare (cabreuva)", "jacare"),
    ("bahia - ba", "bahia"),
    ("embu-guaçu", "embu"),
    ("santa barbara d`oeste", "santa barbara d'oeste"),
    ("olho d%26apos%3bagua", "olho d'agua"),
    ("olho d&apos;agua", "olho d'agua"),
    ("12345", None),
    ("- recife", None),
    ("cur1tiba", "curtiba"),
    ("MACEIÓ\r", "maceio"),
    ("são\r\npaulo", "sao paulo"),
]


def _one(spark, expr, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_clean_city(spark):
    got = _one(spark, clean_city("s"), [c for c, _ in CITY_CASES])
    assert got == [w for _, w in CITY_CASES]


def test_display_city(spark):
    got = _one(spark, display_city("s"), ["  são   paulo ", "RIO DE JANEIRO", "jacare (cabreuva)", None, ""])
    assert got == ["São Paulo", "Rio De Janeiro", "Jacare (cabreuva)", None, ""]


def test_expand_state(spark):
    got = _one(spark, expand_state("s"), [" sp ", "rj", "XX", None, " MG"])
    assert got == ["Sao Paulo", "Rio de Janeiro", "XX", None, "Minas Gerais"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2017-10-18 21:46:59", dt.datetime(2017, 10, 18, 21, 46, 59)),
        ("2017-10-18T21:46:59", dt.datetime(2017, 10, 18, 21, 46, 59)),
        ("2017-10-18", dt.datetime(2017, 10, 18)),
        ("​2018-01-18 21:46:59\r", dt.datetime(2018, 1, 18, 21, 46, 59)),
        (" 2018-01-18 21:46:59\r", dt.datetime(2018, 1, 18, 21, 46, 59)),
        (" 2018-01-18 21:46:59 ", dt.datetime(2018, 1, 18, 21, 46, 59)),
        ("2017-02-30 10:00:00", None),
        ("2017-10-18 24:00:00", None),
        ("2017", None),
        ("18/10/2017 10:00", None),
        ("", None),
        (None, None),
    ],
)
def test_time_rule(spark, text, expected):
    assert _one(spark, to_time("s"), [text]) == [expected]


def test_time_rule_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        # 2017-10-15 00:30 does not exist in that zone (clocks jumped); the wall time stays.
        assert _one(spark, to_time("s"), ["2017-10-15 00:30:00"]) == [dt.datetime(2017, 10, 15, 0, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_date_rule(spark):
    assert _one(spark, to_date("s"), ["2017-10-18 00:00:00", "2017-02-30", None]) == [dt.date(2017, 10, 18), None, None]


def test_money_rule(spark):
    got = _one(spark, to_money("s"), ["1.005", "12,50", "NaN", " 7 ", "-3.456", "1e3", None, "1.004"])
    assert got == [Decimal("1.01"), None, None, Decimal("7.00"), Decimal("-3.46"), None, None, Decimal("1.00")]


def test_count_rule(spark):
    assert _one(spark, to_count("s"), ["2.5", "1000", "999", "n/a", "-1.5"]) == [
        Decimal(3), None, Decimal(999), None, Decimal(-2)
    ]
    assert _one(spark, to_count("s", 5), ["100000", "99999.4"]) == [None, Decimal(99999)]


def test_coordinate_rule(spark):
    got = _one(spark, to_coordinate("s"), ["-23.54562128115268", "999.9999996", "1000", "abc"])
    assert got == [Decimal("-23.545621"), None, None, None]
