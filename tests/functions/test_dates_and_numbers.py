from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, date_from_unix_date, get, lit, struct

from showtally.functions import dates, demographics
from showtally.functions.bits import BitSet
from showtally.functions.shares import percent
from tests.support import evaluate_expression, create_df


def test_is_hour_stamp_requires_valid_hour_and_exact_format(spark):
    valid = ["2024-02-29-23", "1969-12-31-00"]
    invalid = [
        "2026-02-29-00",
        "2026-03-01-24",
        "2026-03-01-05 ",
        "2026-03-01-05\n",
        "2026-3-1-5",
    ]
    actual = evaluate_expression(
        spark, dates.is_hour_stamp("x"), [*valid, *invalid, None]
    )
    assert actual == [True] * 2 + [False] * 6


def test_local_time_is_utc_plus_nine_before_and_after_epoch(spark):
    hour = dates.epoch_hour("x")
    day = dates.local_date(hour)
    parts = struct(
        day, dates.local_hour(hour), dates.week_start(day), dates.hour_stamp(hour)
    )
    assert evaluate_expression(
        spark, parts, ["2024-01-07-14", "2024-01-07-15", "1969-12-31-14"]
    ) == [
        (date(2024, 1, 7), 23, date(2024, 1, 1), "2024-01-07-14"),
        (date(2024, 1, 8), 0, date(2024, 1, 8), "2024-01-07-15"),
        (date(1969, 12, 31), 23, date(1969, 12, 29), "1969-12-31-14"),
    ]
    assert dates.first_stamp(date(2024, 1, 8)) == "2024-01-07-15"
    assert dates.first_stamp(date(2024, 1, 8), offset_hours=-5) == "2024-01-08-05"


def test_age_counts_completed_years(spark):
    ages = {
        date(2006, 2, 28): 20,
        date(2006, 3, 1): 19,
        date(1996, 2, 29): 30,
        None: None,
    }
    future_births = {date(2027, 2, 27): 0, date(2027, 2, 28): -1}
    age = demographics.age_years("x", lit(date(2026, 2, 28)))
    assert evaluate_expression(spark, age, [*ages, *future_births], "date") == [
        *ages.values(),
        *future_births.values(),
    ]


def test_age_groups(spark):
    group = demographics.age_group(demographics.age_decade(col("x"), date(2026, 3, 1)))
    expected = {
        0: "10대",
        19: "10대",
        20: "20대",
        59: "50대",
        126: "60대 이상",
        -1: "기타",
    }
    birth_dates = [date(2026 - age, 3, 1) for age in expected]
    assert evaluate_expression(spark, group, [*birth_dates, None], "date") == [
        *expected.values(),
        "기타",
    ]


@pytest.mark.parametrize(
    "day", ["2026-03-01", "2024-02-28", "2024-02-29", "2027-02-28"]
)
def test_age_decade_matches_age_and_entry_date_around_leap_days(spark, day):
    as_of = date.fromisoformat(day)
    birth_dates = spark.range(-5000, 22_000).select(
        date_from_unix_date("id").alias("birth")
    )
    decade = demographics.age_decade(col("birth"), as_of)
    result_df = birth_dates.select(
        demographics.age_years("birth", lit(as_of)),
        decade,
        demographics.age_decade(col("birth"), as_of - timedelta(days=1)),
        demographics.decade_entry_date("birth", decade),
    )
    for age, current_decade, prev_day_decade, entry_date in result_df.collect():
        assert current_decade == (None if age < 0 else min(max(age // 10, 1), 6) * 10)
        assert (current_decade != prev_day_decade) == (entry_date == as_of)


def test_size_band_lower_bounds_are_inclusive(spark):
    expected = {99_999: "소형", 100_000: "중형", 400_000: "대형", 1_000_000: "초대형"}
    band = demographics.size_band(col("x"))
    assert evaluate_expression(spark, band, list(expected), "long") == list(
        expected.values()
    )


def test_percentages_are_rounded_half_up_exactly(spark):
    # 201 / 400 is exactly 50.25%, but evaluates to slightly less in floating point.
    share = percent(get("x", 0), get("x", 1))
    pairs = [[1, 16], [201, 400], [0, 16], [16, 16], [0, 0]]
    assert evaluate_expression(spark, share, pairs, "array<long>") == [
        6.3,
        50.3,
        0.0,
        100.0,
        None,
    ]


def test_bitset_spans_multiple_words(spark):
    bitset = BitSet("days", 200)
    positions = create_df(spark, "x int", [(0,), (63,), (63,), (64,), (199,)])
    bitset_df = positions.agg(*bitset.gather(col("x")))
    ranges = {
        (1, 62): False,
        (63, 63): True,
        (60, 70): True,
        (65, 198): False,
        (65, 199): True,
    }
    actual = bitset_df.select(
        bitset.count(), *[bitset.has_any(*bounds) for bounds in ranges]
    ).first()
    assert list(actual) == [4, *ranges.values()]
