"""Rule-based public holidays, computed as column expressions to avoid joining a calendar table."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_add, map_from_arrays, when, year

from stocktally.functions.literals import array_literal

MONDAY, THURSDAY, FRIDAY = 0, 3, 4
LAST = -1


@dataclass(frozen=True)
class FixedDateHoliday:
    """A holiday on the same date every year. On a weekend it is also observed on the nearest weekday."""

    name: str
    month: int
    day: int
    first_year: int = 1

    def occasions(self) -> list[tuple[int, int]]:
        """Return every (day of month, weekday) pair on which the holiday can fall."""
        return [(self.day, weekday) for weekday in range(7)]


@dataclass(frozen=True)
class NthWeekdayHoliday:
    """A holiday on the nth (or ``LAST``) occurrence of a weekday in a month. Monday is 0."""

    name: str
    month: int
    weekday: int
    nth: int
    first_year: int = 1

    def __post_init__(self) -> None:
        if self.nth == LAST and self.month == 2:
            raise ValueError("the last week of February has no fixed dates")

    def occasions(self) -> list[tuple[int, int]]:
        """Return every (day of month, weekday) pair on which the holiday can fall."""
        latest_day = (
            monthrange(self.first_year, self.month)[1]
            if self.nth == LAST
            else 7 * self.nth
        )
        return [(day, self.weekday) for day in range(latest_day - 6, latest_day + 1)]


Holidays = tuple[FixedDateHoliday | NthWeekdayHoliday, ...]

# US federal holidays, in calendar order.
US_HOLIDAYS: Holidays = (
    FixedDateHoliday("new_year", 1, 1),
    NthWeekdayHoliday("mlk", 1, MONDAY, 3),
    NthWeekdayHoliday("presidents", 2, MONDAY, 3),
    NthWeekdayHoliday("memorial", 5, MONDAY, LAST),
    FixedDateHoliday("juneteenth", 6, 19, first_year=2021),
    FixedDateHoliday("independence", 7, 4),
    NthWeekdayHoliday("labor", 9, MONDAY, 1),
    NthWeekdayHoliday("columbus", 10, MONDAY, 2),
    FixedDateHoliday("veterans", 11, 11),
    NthWeekdayHoliday("thanksgiving", 11, THURSDAY, 4),
    FixedDateHoliday("christmas", 12, 25),
)


def get_holiday_name(date: Column, holidays: Holidays = US_HOLIDAYS) -> Column:
    """Return the name of the holiday on a date, or null. The lookup key combines month, day and weekday."""
    holidays_by_key = {
        holiday.month * 1000
        + day * 10
        + weekday: {"name": holiday.name, "first_year": holiday.first_year}
        for holiday in holidays
        for day, weekday in holiday.occasions()
    }
    entries = array_literal(
        holidays_by_key.values(), "struct<name string, first_year int>"
    )
    lookup_map = map_from_arrays(array_literal(holidays_by_key, "int"), entries)
    matched_holiday = lookup_map[
        F.month(date) * 1000 + F.day(date) * 10 + F.weekday(date)
    ]
    return when(matched_holiday["first_year"] <= year(date), matched_holiday["name"])


def get_holiday_or_observed_name(
    date: Column, holidays: Holidays = US_HOLIDAYS
) -> Column:
    """Return the name of the holiday that falls on or is observed on a date, or null."""
    fixed_date_holidays = tuple(
        holiday for holiday in holidays if isinstance(holiday, FixedDateHoliday)
    )
    weekday = F.weekday(date)
    weekend_day = date_add(date, when(weekday == FRIDAY, 1).when(weekday == MONDAY, -1))
    return coalesce(
        get_holiday_name(date, holidays),
        get_holiday_name(weekend_day, fixed_date_holidays),
    )
