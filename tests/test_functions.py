"""Scalar helpers and the three classifiers, on hand-built rows."""

import math

import pytest
from pyspark.sql import functions as F

from clickpath.functions import columns as C
from clickpath.functions.rules import event_category, stage_number, step_label


def one(spark, expr, **values):
    cols = ", ".join(f"{k} {t}" for k, (_, t) in values.items())
    df = spark.createDataFrame([tuple(v for v, _ in values.values())], cols)
    return df.select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize("name,expected", [
    ("/access/AB12cd34/checkout", "AB12cd34"), ("/onboarding/intro", "intro"), ("/search", None),
    (" /x/y", "y"), ("/a/", ""), (None, None),
])
def test_path_segment(spark, name, expected):
    assert one(spark, C.path_segment("name"), name=(name, "string")) == expected


@pytest.mark.parametrize("name,expected", [
    ("/Search/?q=café", "/search"), (" /Onboarding/ ", "/onboarding"), ("/", "/"), ("//", "/"), ("/a?b?c", "/a"),
])
def test_normalised_path(spark, name, expected):
    assert one(spark, C.normalised_path("name"), name=(name, "string")) == expected


def test_normalised_email(spark):
    assert one(spark, C.normalised_email("e"), e=("  Élo@Mail.Test \t", "string")) == "élo@mail.test"
    assert one(spark, C.normalised_email("e"), e=("\u00a0a@b.test\u2003", "string")) == "a@b.test"


@pytest.mark.parametrize("n,d,expected", [(1, 16, 6.2), (0, 0, math.nan), (5, 0, math.inf), (3, 3, 100.0), (7, 3, 233.3)])
def test_conversion_rounding(spark, n, d, expected):
    got = one(spark, C.round_one_decimal(C.percent_or_special("n", "d", float("nan"))), n=(n, "long"), d=(d, "long"))
    assert (math.isnan(got) and math.isnan(expected)) or got == expected


def test_drop_off_percent_zero_denominator(spark):
    assert one(spark, C.percent_or_special("n", "d", 0.0), n=(0, "long"), d=(0, "long")) == 0.0
    assert one(spark, C.percent_or_special("n", "d", 0.0), n=(-4, "long"), d=(0, "long")) == -math.inf


def test_step_display_name(spark):
    assert one(spark, C.step_display_name("s", "1.onboarding_"), s=("1.onboarding_pick_genres", "string")) == "Pick Genres"


CASES = [
    # (source, lowered name, value) -> (category, step label, stage)
    (("press", "press", "AccessCheckout.Pay"), ("access_checkout_pay", "8.access_checkout_pay", 8)),
    (("press", "press", "accesscheckout.pay"), ("Interaction", "press", None)),
    (("page", "/", None), ("load", "load", None)),
    (("page", "/onboarding", None), ("onboarding", "1.onboarding_main", 1)),
    (("page", "/onboarding/intro", None), ("onboarding", "1.onboarding_intro", 1)),
    (("page", "/onboarding/loading", None), ("onboarding", "1.onboarding_loading", 1)),
    (("page", "x/onboarding/pick-genres/2", None), ("onboarding", "1.onboarding_pick_genres", 1)),
    (("screen", "artistonboarding", None), ("onboarding", "1.onboarding_pick_artists", 1)),
    (("page", "/onboarding/pick-artists", None), ("onboarding", "1.onboarding_pick_artists", 1)),
    (("page", "/onboarding/link-streaming-service/callback", None), ("onboarding", "1.onboarding_link_streaming", 1)),
    (("page", "/onboarding/x/callback", None), ("onboarding", "1.onboarding_callback", 1)),
    (("press", "onboarding_close", None), ("onboarding", "1.onboarding_close", 1)),
    (("press", "onboarding_skip", "Next"), ("onboarding", "onboarding_skip", 1)),
    (("page", "/search", None), ("search", "3.search", 3)),
    (("page", "/songs/access", None), ("explore", "5.explore", 5)),
    (("page", "/exclusives", None), ("feed", "6.feed", 6)),
    (("page", "/access/ab/checkout", None), ("access_checkout_page", "7.access_checkout_page", 7)),
    (("page", "/access/ab", None), ("access_page", "4.access_page", 4)),
    (("page", "/set-password", None), ("password_page", "2.password_submit", 2)),
    (("press", "password_submit", None), ("Interaction", "2.password_submit", None)),
    (("press", "buy_ticket", None), ("Purchase", "9.buy_ticket", 9)),
    (("press", "share_link", None), ("Interaction", "share_link", None)),
    (("page", "/library", None), ("/library", "/library", None)),
    (("page", None, None), (None, None, None)),
]


@pytest.mark.parametrize("row,expected", CASES)
def test_classifiers(spark, row, expected):
    df = spark.createDataFrame([row], "source string, event_name string, event_value string")
    got = df.select(event_category(), step_label(), stage_number()).first()
    assert tuple(got) == expected
