"""Calendar helpers: lenient day-month-year text, month arithmetic and weekdays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# English month names in calendar order; the three-letter abbreviations are their first letters.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

# Day of one or two digits, month as digits or letters, year of four or two digits. There is no year 0000.
_DMY = r"^\d{1,2}-(\d{1,2}|[A-Za-z]+)-((?!0000)\d{4}|\d{2})\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_month_year(c: ColumnOrName) -> Column:
    """Parse typed date text of the form day-month-year into a date.

    The day has one or two digits; the month is one or two digits, a three-letter English
    abbreviation or the full English name, in any case; the year has four digits, or two
    digits meaning 2000-2099. Anything else, including surrounding blanks and dates that do
    not exist (31-02-2021), gives NULL. No exception is raised for bad text.
    """
    text = _col(c)
    day, month, year = (F.split_part(text, F.lit("-"), F.lit(i)) for i in (1, 2, 3))
    numbers = {name: str(i) for i, full in enumerate(MONTH_NAMES, 1) for name in (full[:3], full)}
    named = F.try_element_at(F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair]), F.lower(month))
    # Kept small: an expression that repeats its parts many times becomes too large to be compiled.
    any_form = F.concat(F.lpad(year, 4, "20"), F.lit("-"), F.when(F.length(month) < 3, month).otherwise(named), F.lit("-"), day)
    # Most dates are two digits, two digits and four, which can be cut out by place.
    by_place = (F.length(text) == 10) & (F.substring(text, 3, 1) == "-") & (F.substring(text, 6, 1) == "-")
    turned = F.concat(F.substring(text, 7, 4), F.substring(text, 3, 4), F.substring(text, 1, 2))
    return F.when(text.rlike(_DMY), F.when(by_place, turned).otherwise(any_form).try_cast("date"))


def add_months_keep_month_end(c: ColumnOrName, months: int) -> Column:
    """Move a date by whole calendar months. A month-end date stays a month end, and a day
    that does not exist in the target month becomes that month's last day."""
    d = _col(c)
    moved = F.add_months(d, months)
    return F.when(d == F.last_day(d), F.last_day(moved)).otherwise(moved)


def months_between_calendar(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Months from ``earlier`` to ``later``: whole when the days of month match or both are
    month ends, otherwise whole months plus the day difference over 31; unrounded double."""
    return F.months_between(_col(later), _col(earlier), roundOff=False)


def next_weekday(c: ColumnOrName, weekday: str = "MONDAY") -> Column:
    """The first given weekday strictly after a date."""
    return F.next_day(_col(c), weekday)


def month_start(c: ColumnOrName) -> Column:
    """The first day of the date's month."""
    return F.trunc(_col(c), "month")
