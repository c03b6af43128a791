"""Parsing of money and date text as the extracts deliver it.

Text that is not a number or a real date, or a value that overflows its
decimal type, fails the whole load instead of turning into NULL: under ANSI
semantics the cast itself raises, and otherwise the explicit check below does,
so the behaviour does not depend on the session's settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stockpulse.functions.keys import trimmed


def _required(raw: Column, parsed: Column, what: str) -> Column:
    """``parsed``, or a query failure when non-NULL ``raw`` text did not parse."""
    return F.when(raw.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unparseable {what}: '"), raw, F.lit("'")))).otherwise(parsed)


def money(col: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """Money text such as ``$1,234.50`` or `` $275.06 `` as a decimal.

    Every ``$`` and ``,`` is removed, then surrounding white space; the cast
    rounds half away from zero to ``scale`` places (``$3.005`` gives 3.01).
    NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return _required(c, trimmed(F.translate(c, "$,", "")).cast(DecimalType(precision, scale)), "money")


def iso_date(col: str | Column) -> Column:
    """Year-month-day text with one- or two-digit month and day (``2016-3-7``)."""
    c = F.col(col) if isinstance(col, str) else col
    return _required(c, F.to_date(trimmed(c), "yyyy-M-d"), "date")


def day_first_date(col: str | Column) -> Column:
    """Day-first text ``d/M/yyyy`` with optional padding (``8/1/2017`` is 8 January)."""
    c = F.col(col) if isinstance(col, str) else col
    return _required(c, F.to_date(trimmed(c), "d/M/yyyy"), "date")
