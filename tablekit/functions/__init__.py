"""Column -> Column helpers. All are built-in Spark expressions, so they stay in the JVM."""

from tablekit.functions.dates import (
    add_months_keep_month_end,
    month_start,
    months_between_calendar,
    next_weekday,
    parse_day_month_year,
)
from tablekit.functions.numbers import (
    checked_sqrt,
    fits_decimal,
    plain_digits_to_decimal,
    round_half_up,
)
from tablekit.functions.text import (
    blank_to_null,
    initcap_words,
    money_mask,
    pad_or_cut,
    remove_chars,
    shortest_decimal_text,
)

__all__ = [
    "add_months_keep_month_end",
    "blank_to_null",
    "checked_sqrt",
    "fits_decimal",
    "initcap_words",
    "money_mask",
    "month_start",
    "months_between_calendar",
    "next_weekday",
    "pad_or_cut",
    "parse_day_month_year",
    "plain_digits_to_decimal",
    "remove_chars",
    "round_half_up",
    "shortest_decimal_text",
]
