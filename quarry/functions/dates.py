"""Calendar days and clock times from month/day/year text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of the date part: month and day of one or two digits, four-digit year.
MONTH_DAY_YEAR = "M/d/yyyy"
_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# 01/31/2015 05:09:00 PM
_CLOCK_SHAPE = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]\z"


def month_day_year(text: Column | str) -> Column:
    """The calendar date in ``text`` before its first space, read as month/day/year.

    Only the part before the first space is read, so a trailing time of any
    shape is ignored.  Text that is not a real date in that form (empty,
    ``N/A``, ``02/30/2016``, month 13, ISO text) gives null instead of failing.
    """
    c = F.col(text) if isinstance(text, str) else text
    part = F.substring_index(c, " ", 1)
    return F.when(part.rlike(_DATE_SHAPE), F.try_to_date(part, MONTH_DAY_YEAR))


def clock_seconds(text: Column | str) -> Column:
    """Seconds from the start of 1970 to a time such as ``01/31/2015 05:09:00 PM``, as clocks show it.

    No time zone is applied, so differences ignore clock changes.  Text in another
    form, or that names no real day, gives null.
    """
    c = F.col(text) if isinstance(text, str) else text

    def number(start: int) -> Column:
        return F.substring(c, start, 2).try_cast("bigint")

    afternoon = F.when(F.upper(F.substring(c, 21, 1)) == "P", 12).otherwise(0)
    seconds = (number(12) % 12 + afternoon) * 3600 + number(15) * 60 + number(18)
    days = F.unix_date(F.try_to_date(F.substring(c, 1, 10), "MM/dd/yyyy")).cast("bigint")
    return F.when(c.rlike(_CLOCK_SHAPE), days * 86400 + seconds)
