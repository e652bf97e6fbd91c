"""Money text such as ``$1,234.50 `` read as two-decimal numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(10,2)"


def parse_money(c: Column | str, keep_point: bool = True) -> Column:
    """Strip dollar signs, thousands commas and white space, then read a decimal.

    With ``keep_point=False`` the decimal point is stripped too, reproducing
    the legacy loader, which turned ``$1,200.00`` into 120000. Text that is
    not a number after stripping, empty text, null and values that do not fit
    ``decimal(10,2)`` give null. A column of decimals, as stored tables have,
    is returned as it is.
    """
    c = F.col(c) if isinstance(c, str) else c
    if keep_point:
        stripped = F.regexp_replace(c, r"[$,\s]", "")
        shape = r"^[0-9]+(\.[0-9]+)?$"
    else:
        stripped = F.regexp_replace(c, r"[$.,\s]", "")
        shape = r"^[0-9]+$"
    stored = F.typeof(c).startswith("decimal")
    return F.when(stored, c.try_cast(MONEY_TYPE)).when(stripped.rlike(shape), stripped.try_cast(MONEY_TYPE))
