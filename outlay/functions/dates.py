"""Date parsing and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four digits, two digits and two digits, separated by hyphens.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date(text: Column) -> Column:
    """The DATE written as yyyy-MM-dd, or null for any other text or an impossible day."""
    return F.when(
        text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd")
    )


# Other ways in which card rows write a day: the exact text and its format.
OTHER_DATES = ((r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z", "yyyy/MM/dd"), (r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z", "dd.MM.yyyy"))


def otherwise_written_date(text: Column) -> Column:
    """The DATE written as yyyy/MM/dd or dd.MM.yyyy, or null for any other text or an impossible day."""
    return F.coalesce(*[F.when(text.rlike(exact), F.try_to_date(text, form)) for exact, form in OTHER_DATES])


def day_name(date: Column) -> Column:
    """Full English day name, such as 'Saturday'."""
    return F.date_format(date, "EEEE")


def is_weekend(date: Column) -> Column:
    """True on Saturday and Sunday, null for a null date."""
    return F.dayofweek(date).isin(1, 7)


def month_start(date: Column) -> Column:
    return F.trunc(date, "MM")


def month_starts_between(start: Column, end: Column) -> Column:
    """Array of every first-of-month date inside the closed range [start, end].

    A start in mid-month skips its own month; an empty or reversed range
    gives an empty array.
    """
    first = F.when(start == F.trunc(start, "MM"), start).otherwise(
        F.add_months(F.trunc(start, "MM"), 1)
    )
    return F.when(
        first <= end, F.sequence(first, end, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))
