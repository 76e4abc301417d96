"""Ages, age groups and audience size bands."""

from calendar import monthrange
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_add,
    lit,
    months_between,
    when,
)

from showtally.functions.text import look_up

# Report labels: age groups by decade, "other" for a missing or invalid age, and "unknown" gender.
AGE_GROUPS = {
    10: "10대",
    20: "20대",
    30: "30대",
    40: "40대",
    50: "50대",
    60: "60대 이상",
}
OTHER_AGE_GROUP = "기타"
UNKNOWN_GENDER = "알 수 없음"

# Size band labels (small, medium, large, extra large), keyed by minimum viewer count.
SIZE_BANDS = {0: "소형", 100_000: "중형", 400_000: "대형", 1_000_000: "초대형"}


def age_years(birth_date: Column | str, as_of: Column | str) -> Column:
    """Return age in years, truncated toward zero, so a birth date under a year ahead gives 0.

    A 29 February birthday falls on 28 February in non-leap years.
    """
    return (months_between(as_of, birth_date, False) / 12).cast("int")


def age_decade(birth_date: Column, as_of: date) -> Column:
    """Return the `AGE_GROUPS` key as of a date, from 10 (ages 0 to 19) to 60 (ages 60 and over).

    Consistent with `age_years`, and null where that is null or negative. It only compares the
    birth date with date literals, which is several times faster.
    """
    decades_desc = sorted(AGE_GROUPS, reverse=True)
    return coalesce(
        *[
            when(birth_date <= _latest_birth_date(decade, as_of), decade)
            for decade in decades_desc
        ]
    )


def _latest_birth_date(decade: int, as_of: date) -> date:
    """Return the latest birth date of anyone who has reached the age decade by `as_of`."""
    is_youngest_group = decade == min(AGE_GROUPS)
    year = as_of.year + 1 if is_youngest_group else as_of.year - decade
    month_end = date(year, as_of.month, monthrange(year, as_of.month)[1])
    anniversary = month_end.replace(day=min(as_of.day, month_end.day))
    if is_youngest_group:
        return anniversary - timedelta(days=1)
    # By the last day of February, every February birthday has passed, including the 29th.
    return month_end if (as_of + timedelta(days=1)).day == 1 else anniversary


def decade_entry_date(birth_date: Column | str, decade: Column) -> Column:
    """Return the date on which someone born on `birth_date` enters the given age decade."""
    age_zero_start = date_add(add_months(birth_date, -12), 1)
    return when(decade == min(AGE_GROUPS), age_zero_start).otherwise(
        add_months(birth_date, decade * 12)
    )


def age_group(decade: Column | str) -> Column:
    """Map an age decade to its report label."""
    return coalesce(look_up(decade, AGE_GROUPS), lit(OTHER_AGE_GROUP))


def size_band(viewer_count: Column, bands: Mapping[int, str] = SIZE_BANDS) -> Column:
    """Return the label of the highest band whose threshold the viewer count meets."""
    thresholds = sorted(bands, reverse=True)
    return coalesce(
        *[when(viewer_count >= threshold, bands[threshold]) for threshold in thresholds]
    )
