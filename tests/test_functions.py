import math

import pytest
from pyspark.sql.functions import lit

from cartload.functions import display
from cartload.functions.aggregates import correlation, latest_non_null
from cartload.functions.geo import haversine_km
from cartload.functions.numbers import to_cents, percent, two_decimals
from cartload.functions.text import normalize_text
from cartload.functions.times import (
    calendar_days_between,
    hours_between,
    timestamp_ntz_literal,
    month_start,
)
from cartload.operators.frames import literal_frame
from tests.made_up import at


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def test_to_cents_rounds_half_away_from_zero_and_tolerates_float_error(evaluate):
    amounts = (0.1 + 0.2, 0.125, -0.125, 19.99, 0.0, math.nan, math.inf)
    assert evaluate(*(to_cents(lit(a)) for a in amounts)) == [
        30,
        13,
        -13,
        1999,
        0,
        None,
        None,
    ]


def test_percentages_round_half_up(evaluate):
    ratios = (percent(lit(57), lit(20000)), lit(4.125 - 1e-14), percent(lit(1), lit(0)))
    assert evaluate(*map(two_decimals, ratios)) == [0.29, 4.13, None]


def test_time_functions_ignore_session_time_zone(evaluate, at_scale):
    start = timestamp_ntz_literal("2017-10-14 23:59:00")
    in_dst_gap = timestamp_ntz_literal("2017-10-15 00:29:00")
    assert evaluate(
        calendar_days_between(start, in_dst_gap),
        hours_between(start, in_dst_gap),
        month_start(in_dst_gap),
    ) == [1, 0.5, at("2017-10-01")]


def test_haversine_for_nearby_antipodal_and_null_points(spark):
    rows = [(0.0, 0.0, 0.0, 1.0), (10.0, 20.0, -10.0, -160.0), (1.0, 2.0, None, 3.0)]
    points = literal_frame(spark, rows, "a double, b double, c double, d double")
    distances = [
        row[0] for row in points.select(haversine_km("a", "b", "c", "d")).collect()
    ]
    assert distances == [pytest.approx(111.1949), pytest.approx(6371 * math.pi), None]


def test_normalize_text_ignores_case_accents_unicode_form_and_whitespace(spark):
    spellings = ["São Brás", "SA\u0303O\t\nBRA\u0301S", "  sao  bras ", " ", None]
    names = literal_frame(spark, zip(spellings), "name string")
    assert [row[0] for row in names.select(normalize_text("name")).collect()] == [
        "sao bras"
    ] * 3 + ["", None]


def test_latest_non_null_skips_nulls_and_breaks_ties(spark):
    rows = [("old", 1, "a"), ("tied", 2, "b"), ("wins", 2, "c")]
    rows += [(None, 3, "d"), ("undated", None, "e")]
    df = literal_frame(spark, rows, "city string, time int, id string")
    assert df.select(latest_non_null("city", "time", "id")).first()[0] == "wins"


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], None),
        ([(1.0, 2.0)], None),
        ([(0.1, 2.0), (0.1, 3.0), (0.1, 5.0)], None),
        ([(1.0, 4.0), (2.0, 2.0), (50.0, None)], pytest.approx(-1)),
    ],
)
def test_correlation_is_null_where_undefined(spark, rows, expected):
    pairs = literal_frame(spark, rows, "x double, y double")
    assert pairs.select(correlation("x", "y")).first()[0] == expected


def test_display_formatting(evaluate):
    cases = {
        "4a3135a7…": display.short_id(lit("4a3135a7927bc75a")),
        "Solar led garlands": display.sentence_case(lit("solar_LED_garlands")),
        "Ímãs": display.sentence_case(lit("ímãs")),
        "Oui": display.code_to_label(lit("yes"), {"yes": "Oui"}),
        "maybe": display.code_to_label(lit("maybe"), {"yes": "Oui"}),
        "5 ★": display.format_stars(lit(5)),
        "1 234 567": display.count_text(lit(1234567.9)),
        "6,3 %": display.decimal_text(lit(6.26), 1, "%"),
        "1235 R$": display.decimal_text(lit(1234.6), 0, "R$"),
        "-0.35": display.decimal_text(lit(-0.349), 2, point="."),
        "2,4 M R$": display.money_text(lit(2_440_000.0)),
        "12 345 R$": display.money_text(lit(12345.99)),
        "100 R$": display.money_text(lit(99.99999999)),
        None: display.money_text(lit(None).cast("double")),
    }
    assert evaluate(*cases.values()) == list(cases)
