"""Parsing of the export layout's posting-date strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter day and month names used by the export date format,
# e.g. "Mon Apr 06 22:19:45 PDT 2026".
DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

EXPORT_DATE_REGEX = (
    "^(" + "|".join(DAY_NAMES) + ") (" + "|".join(MONTH_NAMES) + ") "
    "([0-9]{2}) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] PDT ([0-9]{4})\\z"
)


def export_posting_day(date: Column | str) -> Column:
    """Calendar day of an export date string, as written (no time-zone shift).

    Only the exact form ``Www Mmm dd HH:mm:ss PDT yyyy`` parses; anything else,
    including impossible days such as Feb 30, gives NULL.
    """
    d = F.col(date) if isinstance(date, str) else date
    ok = F.coalesce(d.rlike(EXPORT_DATE_REGEX), F.lit(False))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.regexp_extract(d, EXPORT_DATE_REGEX, 2))
    iso = F.concat_ws(
        "-",
        F.regexp_extract(d, EXPORT_DATE_REGEX, 5),
        F.lpad(month.cast("string"), 2, "0"),
        F.regexp_extract(d, EXPORT_DATE_REGEX, 3),
    )
    return F.when(ok, F.try_to_date(iso, "yyyy-MM-dd"))
