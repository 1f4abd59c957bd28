"""Column expressions that type the text fields of API records.

Dates are parsed strictly (only a real day written YYYY-MM-DD is a date) and
values leniently (anything that is not a plain decimal number is missing).
Both stay JVM-side expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point, optional
# exponent.  Rejects "NaN", "n/a", "", "12,345" and suffixed forms like "123d",
# which a bare cast to double would accept or turn into NaN.  ``\z`` is the very
# end of the text, where ``$`` would also match before a final line break.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# A calendar day written as four-digit year, two-digit month, two-digit day.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def plain_number(text: Column) -> Column:
    """The double a plain decimal string holds, else NULL."""
    return F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast("double"))


def strict_date(text: Column) -> Column:
    """The date a YYYY-MM-DD string names, else NULL (also for 2025-02-30)."""
    return F.when(text.rlike(ISO_DAY_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def is_strict_date(text: Column) -> Column:
    """True when ``text`` is a real day written YYYY-MM-DD; false for NULL."""
    return F.coalesce(strict_date(text).isNotNull(), F.lit(False))
