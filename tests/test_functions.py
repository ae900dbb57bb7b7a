"""Column expressions, one rule at a time."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstar.functions import (
    clean_string,
    null_if_missing,
    parse_mixed_date,
    read_decimal,
    read_int,
    read_long,
    round_half_even,
    strip_space,
    title_case_letters,
)
from tests.helpers import text_frame


def values(spark, expr, inputs):
    df = text_frame(spark, ["v"], [(v,) for v in inputs])
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


# Dates made up for the test, one for each accepted spelling and each way to fail.
@pytest.mark.parametrize("raw, expected", [
    ("2023-07-08", dt.date(2023, 7, 8)),
    ("12/31/2025", dt.date(2025, 12, 31)),
    ("7/8/2023", dt.date(2023, 7, 8)),
    ("Saturday, July 08, 2023", dt.date(2023, 7, 8)),
    ("Monday, July 8, 2023", dt.date(2023, 7, 8)),
    ("30/6/2022", dt.date(2022, 6, 30)),
    ("2022/6/30", dt.date(2022, 6, 30)),
    ("20220630", dt.date(2022, 6, 30)),
    ("6-30-2022", dt.date(2022, 6, 30)),
    ("October 9, 2021", dt.date(2021, 10, 9)),
    ("Oct 9, 2021", dt.date(2021, 10, 9)),
    ("9 October 2021", dt.date(2021, 10, 9)),
    ("9 Oct 2021", dt.date(2021, 10, 9)),
    ("2021-10-09T05:06:07", dt.date(2021, 10, 9)),
    ("\n 2023-07-08  ", dt.date(2023, 7, 8)),
    ("Blursday, July 8, 2023", None),
    ("4/31/2023", None),
    ("2021-10-09T24:06:07", None),
    ("7/8/23", None),
    ("61234", None),
    ("soon", None),
    ("N/A", None),
    ("", None),
    (None, None),
])
def test_parse_mixed_date(spark, raw, expected):
    assert values(spark, parse_mixed_date, [raw]) == [expected]


# Texts made up for the test.
@pytest.mark.parametrize("raw, expected", [
    (" green mill\t", "Green Mill"),
    ("d'arcy-upon-wye", "D'Arcy-Upon-Wye"),
    ("4th gate", "4Th Gate"),
    ("NULL", None),
    ("None", None),
    ("NAN", None),
    ("", None),
    ("Nonetheless", "Theless"),
    ("NULL east", " East"),
    ("ÉTANG", "Étang"),
    ("SILVER ", "Silver"),
    (None, None),
])
def test_clean_string(spark, raw, expected):
    assert values(spark, clean_string, [raw]) == [expected]


def test_title_case_matches_letter_runs(spark):
    samples = ["a\tb", "x  y", "ABC def", "1st-2nd", "ça va", "o'neil"]

    def by_runs(s):
        out, prev_letter = [], False
        for ch in s:
            out.append((ch.lower() if prev_letter else ch.upper()) if ch.isalpha() else ch)
            prev_letter = ch.isalpha()
        return "".join(out)

    assert values(spark, title_case_letters, samples) == [by_runs(s) for s in samples]


def test_missing_tokens_are_exact_and_case_sensitive(spark):
    raw = ["NULL", "N/A", "n/a", "#N/A", " NULL", "Null", "nan", "NaN", "-nan", "", "x"]
    assert values(spark, null_if_missing, raw) == [None, None, None, None, " NULL", "Null", None, None, None, None, "x"]


def test_strip_space_handles_unicode_whitespace(spark):
    assert values(spark, strip_space, ["\t a b \n", "　x ", "  "]) == ["a b", "x", ""]


def test_read_numbers(spark):
    raw = ["1", "-5", "3.5", "12.9", "-12.9", " 7 ", "\t1000 \n", "2.0", "two", "ORD-?", "NaN", "inf", "",
           None, "99999999999999999999", "5000000105.0"]
    longs = values(spark, read_long, raw)
    assert longs == [1, -5, 3, 12, -12, 7, 1000, 2, None, None, None, None, None, None, None, 5000000105]
    ints = values(spark, read_int, ["2147483647", "2147483648", "12.7"])
    assert ints == [2147483647, None, 12]


def test_ids_above_two_to_the_53_stay_exact(spark):
    assert values(spark, read_long, ["9007199254740993", "9223372036854775807"]) == [
        9007199254740993, 9223372036854775807]
    assert str(values(spark, read_decimal, ["12.5"])[0]) == "12.5000000000"


def test_round_half_even_works_on_binary_value(spark):
    df = spark.createDataFrame([(1.015,), (0.125,), (-0.125,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [1.01, 0.12, -0.12]


def test_round_half_even_equals_numpy(spark):
    rng = np.random.default_rng(7)
    xs = [float(x) for x in np.concatenate([rng.uniform(-1000, 1000, 300).round(3), np.arange(0, 5, 0.005)])]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [float(np.round(x, 2)) for x in xs]
