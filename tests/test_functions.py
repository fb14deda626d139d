"""Test column expressions against hand-computed values and Python reference implementations."""

import datetime
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sojourn.functions import dates, parsing, pricing, text
from sojourn.functions.draws import clip_to_int
from sojourn.operators.official_stats import parse_figure, place_key
from tests.helpers import utc


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases: dict, data_type: str = "string"):
        df = spark.createDataFrame(
            list(enumerate(cases)), f"place int, value {data_type}"
        )
        results = df.orderBy("place").select(column_fn(F.col("value"))).collect()
        assert {value: result[0] for value, result in zip(cases, results)} == cases

    return assert_cases


def test_parse_date_requires_year_month_and_day(check):
    expected = datetime.date(2024, 3, 5)
    valid = [
        "2024-03-05",
        " 2024-03-05  ",
        "2024-3-5",
        "2024-03-05T23:59-11:00",
        "2024-03-05 x",
    ]
    invalid = [None, "", "2024", "2024-03", "2024/03/05", "05-03-2024"]
    invalid += ["2023-02-29", "0000-01-01"]
    invalid += [
        "+2024-03-05",
        "12024-03-05",
        "\t2024-03-05",
        "2024-03-05\n",
        "٢٠٢٤-03-05",
    ]
    check(parsing.parse_date, dict.fromkeys(valid, expected) | dict.fromkeys(invalid))


def test_parse_integer_accepts_only_signed_digits_in_int32_range(check):
    valid = {"7": 7, " +07 ": 7, "-2147483648": -(2**31), "0" * 30 + "1": 1}
    invalid = [None, "", " ", "2147483648", "1.0", "1e2", "1 2", "\t1", "1\n", "-", "٣"]
    check(parsing.parse_integer, valid | dict.fromkeys(invalid))


def test_parse_double_accepts_only_decimal_numbers(check):
    valid = {"1": 1.0, " -1.5 ": -1.5, ".5": 0.5, "5.": 5.0, "+1E-2": 0.01}
    invalid = [
        None,
        "",
        ".",
        "e3",
        "1e",
        "1f",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1,5",
        "1\r",
    ]
    check(parsing.parse_double, valid | dict.fromkeys(invalid))


def test_parse_figure_ignores_whitespace_and_requires_integral_values(check):
    grouped = dict.fromkeys(
        ["1 234 567", "1\xa0234\xa0567", " 1\u202f234\u2009567\t"], 1234567
    )
    integral = {
        "12.0": 12,
        "1e3": 1000,
        "-0.0": 0,
        "0e99999999999": 0,
        "1200e-2": 12,
        "-.5E1": -5,
    }
    boundary = {"-9223372036854775808": -(2**63), "9.223372036854775807e18": 2**63 - 1}
    invalid = [
        None,
        "",
        "n/a",
        "1,5",
        "12.5",
        "1.204.377",
        "1\u200b234",
        str(2**63),
        "1e19",
    ]
    invalid += [
        "1." + "0" * 60 + "1",
        "1e-400",
        "1e2147483647",
        "1e99999999999999999999",
    ]
    check(parse_figure, grouped | integral | boundary | dict.fromkeys(invalid))


def test_parse_figure_matches_python_decimal(check):
    def reference_parse(raw: str) -> int | None:
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", raw):
            return None
        value = Decimal(raw)
        return int(value) if -(2**63) <= value < 2**63 and value == int(value) else None

    rng = random.Random(1)
    samples = (
        "".join(rng.choices("0001199..e-+", k=rng.randint(1, 8))) for _ in range(5000)
    )
    check(parse_figure, {raw: reference_parse(raw) for raw in samples})


def test_utc_date_ignores_session_time_zone(check):
    cases = {
        utc(2024, 1, 31, 23, 59, 59): datetime.date(2024, 1, 31),
        utc(1969, 12, 31, 23, 59, 59, 500_000): datetime.date(1969, 12, 31),
    }
    check(dates.utc_date, cases, "timestamp")


def test_tokenizer_keeps_letters_and_inner_apostrophes(check):
    cases = {
        "Isn’t it GOOD?": ["isn't", "it", "good"],
        "'rock'n'roll' a''b": ["rock'n'roll", "a", "b"],
        "4B très_bien 😀 хорошо": ["b", "très", "bien", "хорошо"],
        "İyi": ["i\u0307yi"],
        None: [],
    }
    check(text.words, cases)


def test_format_id_pads_without_truncating(check):
    check(
        lambda n: text.format_id("RES", n, 6),
        {7: "RES000007", 1234567: "RES1234567"},
        "int",
    )


def test_clip_to_int_truncates_and_preserves_null(check):
    check(
        lambda x: clip_to_int(x, 1, 14),
        {-3.0: 1, 2.9: 2, 1e30: 14, None: None},
        "double",
    )


def test_stay_price_depends_on_season_and_party_size(check):
    def total_price(is_peak):
        nightly_price = pricing.nightly_price(F.lit(400), is_peak)
        return pricing.stay_price(nightly_price, F.lit(5), F.lit(3))

    check(
        total_price, {True: Decimal(3900), False: Decimal(1300), None: None}, "boolean"
    )


def test_stay_price_rounds_half_cent_away_from_zero(check):
    def total_price(base):
        return pricing.stay_price(
            pricing.nightly_price(base, F.lit(False)), F.lit(1), F.lit(2)
        )

    check(
        total_price,
        {1: Decimal("0.58"), 381: Decimal("219.08"), -1: Decimal("-0.58")},
        "int",
    )


def test_place_key_normalizes_spelling_variants(check):
    spellings = ["Fès", " FES ", "Fès-Meknès", "fes - sud"]
    check(
        place_key,
        dict.fromkeys(spellings, "fes") | {"El Jadida": "el jadida", None: None},
    )
