"""Date parsing and date arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The landing files write dates as month/day/year without zero padding.
DATE_FORMAT = "M/d/yyyy"
# Text shape accepted for DATE_FORMAT: one or two digit month and day, a four digit year.
_MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, fmt: str = DATE_FORMAT) -> Column:
    """Read date text; anything that is not a real date in ``fmt`` gives null.

    Impossible days such as ``2/30/2019``, other layouts (``2018-07-04``,
    day-first text), words, empty text and null all become null. For the
    default month/day/year format the text must also have exactly that shape,
    so five-digit years or padded text never slip through. A column that
    holds dates already, as stored tables do, is returned as it is.
    """
    c = _col(c)
    parsed = F.try_to_date(c, fmt)
    if fmt == DATE_FORMAT:
        parsed = F.when(c.rlike(_MDY_SHAPE), parsed)
    return F.when(F.typeof(c) == "date", c.try_cast("date")).otherwise(parsed)


def age_at(birthday: Column | str, as_of: dt.date | str) -> Column:
    """Completed years from ``birthday`` to ``as_of``; null when birthday is null.

    One less than the year difference while as_of's (month, day) comes before
    the birthday's, so a 29 February birthday is reached on 1 March in common
    years.
    """
    b = _col(birthday)
    ref = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))
    before = (F.month(ref) < F.month(b)) | (
        (F.month(ref) == F.month(b)) & (F.dayofmonth(ref) < F.dayofmonth(b))
    )
    return (F.year(ref) - F.year(b) - F.when(before, 1).otherwise(0)).cast("int")
