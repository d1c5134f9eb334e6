"""Sale dates, calendar parts and financial-year labels as Column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sale dates are written yyyy/MM/dd; some deliveries use ISO yyyy-MM-dd.
SLASH_PATTERN = "yyyy/MM/dd"
ISO_PATTERN = "yyyy-MM-dd"

# A financial year runs from July to the following June.
FIRST_FISCAL_MONTH = 7


def try_sale_date(text: Column) -> Column:
    """The date written in ``text`` in either accepted pattern, else null."""
    return F.coalesce(F.try_to_date(text, SLASH_PATTERN), F.try_to_date(text, ISO_PATTERN))


def sale_date(text: Column) -> Column:
    """Parse a sale date strictly: null stays null; unreadable or impossible
    dates (such as 2031/02/30) fail the job instead of being dropped."""
    parsed = try_sale_date(text)
    return (F.when(text.isNull(), F.lit(None).cast("date"))
            .when(parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unreadable sale date: "), text)))
            .otherwise(parsed))


def is_valid_sale_date(text: Column) -> Column:
    """True when ``text`` is null or a real date in an accepted pattern."""
    return text.isNull() | try_sale_date(text).isNotNull()


def calendar_parts(date: Column) -> dict[str, Column]:
    """Calendar year, month number and full English month name of ``date``."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "month_name": F.date_format(date, "MMMM"),
    }


def month_year_label(month: Column, year: Column) -> Column:
    """Unpadded ``<month>-<year>`` such as ``7-2031``; a null part is left out."""
    return F.concat_ws("", month.cast("string"), F.lit("-"), year.cast("string"))


def fiscal_year(year: Column, month: Column) -> Column:
    """Financial year (named by the calendar year in which it starts)."""
    return (year - (month < FIRST_FISCAL_MONTH).cast("int")).cast("int")


def year_period_label(fy: Column) -> Column:
    """``July <fy> - June <fy + 1>``, null when ``fy`` is null."""
    return F.when(fy.isNotNull(), F.format_string("July %d - June %d", fy, fy + 1))


def month_start(year: Column, month: Column) -> Column:
    """First day of the month."""
    return F.make_date(year, month, F.lit(1))


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    return year * 12 + month - 1


def utc_instant(text: str) -> dt.datetime:
    """The moment written in ``text`` as ISO date and time; without an offset it is UTC."""
    moment = dt.datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
