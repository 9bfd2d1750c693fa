"""Table-driven tests for column expressions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from kitstock import DEFAULT_RULES
from kitstock.functions import numbers, parts, text, times
from tests.support import at, make_dataframe, collect_rows, settings

FOLDING_CASES = {
    "MNT-a": "mnt-a",
    "CÔTÉ": "cote",
    "CÔTÉ": "cote",
    " Añ\t": " an\t",
    "ØŁỆİ": "olei",
    "ΟΔΌΣ": "οδοσ",
    "前🔧": "前🔧",
    "\u1f08\u30ac": "αカ",
    "\u0391\u0313\u30ab\u3099": "αカ",
    "": "",
}


def assert_maps(spark, function, cases, dtype="string"):
    df = make_dataframe(spark, [(value,) for value in cases], {"value": dtype})
    assert dict(collect_rows(df.select("value", function(F.col("value"))))) == cases


def test_fold_normalizes_only_case_and_accents(spark):
    assert_maps(spark, text.fold, {**FOLDING_CASES, None: None})


def test_fold_literal_matches_column_folding():
    assert {value: text.fold_literal(value) for value in FOLDING_CASES} == FOLDING_CASES


def test_contains_any_matches_tokens_literally(spark):
    cases = {"x1_cc": True, "x1-cc": False, "50%": True, "50": False}
    assert_maps(spark, lambda key: text.contains_any(key, ["1_CC", "%"]), cases)


def test_leading_number(spark):
    parseable = {
        "12.5x": 12.5,
        ".75": 0.75,
        "1,249.00": 1,
        "1.2e2": 120,
        "  -3 ": -3,
        "+4.": 4,
        "7e": 7,
        "5d": 5,
    }
    unparseable = dict.fromkeys(["", "$5", "NaN", "Infinity", "\t5", "-", ".", "５"], 0)
    assert_maps(spark, numbers.leading_number, {**parseable, **unparseable, None: None})


def test_is_number(spark):
    assert_maps(
        spark,
        numbers.is_number,
        {" 12.5 ": True, "1e3": True, "12.5x": False, "": False, "1\n": False},
    )


def test_nearest_int_rounds_half_away_from_zero_and_clamps(spark):
    cases = {
        3.5: 4,
        2.5: 3,
        -2.5: -3,
        0.49999999999999994: 0,
        1e30: 2**31 - 1,
        float("-inf"): -(2**31),
        None: None,
    }
    assert_maps(spark, numbers.nearest_int, cases, "double")


def test_round_down_does_not_overflow(spark):
    assert_maps(spark, numbers.round_down, {2.9: 2, -0.5: -1, 1e300: 1e300}, "double")


def test_part_numbers(spark):
    assert_maps(
        spark,
        lambda name: parts.common_part(name, DEFAULT_RULES),
        {" Gen 1-X_a\t": "Gen1X_a\t", None: None},
    )
    assert_maps(
        spark,
        lambda kit: parts.base_part(kit, DEFAULT_RULES),
        {"B_cc_1": "B", "B": "", "_cc": ""},
    )


def test_single_unit_codes(spark):
    cases = {
        "A.1": True,
        ".1": True,
        "A.2": False,
        "A.11": False,
        "A.1 B.1": False,
        " A.1": False,
        None: None,
    }
    assert_maps(spark, lambda code: parts.is_single_unit(code, DEFAULT_RULES), cases)


def test_well_formed_codes(spark):
    valid = ["A.1", " A.01  B.c.999999999 ", "..5", " ".join(["A.1"] * 20000)]
    invalid = [
        "",
        " ",
        None,
        ".1",
        "A.",
        "A.0",
        "A.00 B.1",
        "A.1234567890",
        "A.1 B",
        "A.1x",
        "A.١",
        "A.1\n",
    ]
    assert_maps(
        spark,
        parts.is_well_formed,
        {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)},
    )


def test_terms_split_on_last_dot(spark):
    assert_maps(spark, parts.term_keys, {"É.1.2  b.03": ["e.1", "b"]})
    assert_maps(spark, parts.term_counts, {"É.1.2  b.03": [2, 3]})


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu", "America/Los_Angeles"])
def test_utc_truncation_ignores_session_time_zone(spark, zone):
    sunday_night = at(days=7, seconds=-0.5)
    before_epoch = datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        days = {sunday_night: date(2025, 3, 9), before_epoch: date(1969, 12, 31)}
        assert_maps(spark, times.utc_day, days, "timestamp")
        assert_maps(
            spark,
            times.utc_week,
            {sunday_night: date(2025, 3, 3), at(days=7): date(2025, 3, 10)},
            "timestamp",
        )
        assert_maps(
            spark, times.utc_hour, {sunday_night: at(days=6, hours=23)}, "timestamp"
        )


def test_elapsed_units_rounds_toward_negative_infinity(spark):
    cases = {at(seconds=1.9): 1, at(seconds=-0.1): -1}
    assert_maps(
        spark,
        lambda end: times.elapsed_units(times.timestamp_literal(at()), end),
        cases,
        "timestamp",
    )
