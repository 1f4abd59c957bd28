"""Row filters over observations and snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The API's type code for confirmed demand; other codes (forecasts, net
# generation, interchange and malformed variants like "d" or "D ") are not it.
CONFIRMED_DEMAND = "D"

# A daily run asks for its own day and the two days before it.
LOOKBACK_DAYS = 2


def confirmed_demand(rows: DataFrame, type_code: str = CONFIRMED_DEMAND) -> DataFrame:
    """Rows whose type equals the confirmed-demand code exactly."""
    return rows.where(F.col("type") == F.lit(type_code))


def recent_window(rows: DataFrame, as_of: dt.date, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Rows whose period lies in ``as_of - lookback_days .. as_of``."""
    first = as_of - dt.timedelta(days=lookback_days)
    return rows.where(F.col("period").between(F.lit(first), F.lit(as_of)))


def date_range(rows: DataFrame, start: dt.date | None, end: dt.date | None, column: str = "period") -> DataFrame:
    """Inclusive range filter; a missing bound leaves that side open."""
    if start is not None:
        rows = rows.where(F.col(column) >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col(column) <= F.lit(end))
    return rows


def members(rows: DataFrame, column: str, names) -> DataFrame:
    """Rows whose ``column`` equals one of ``names`` exactly; ``None`` keeps all.

    An empty selection keeps nothing, as an emptied filter widget would.
    """
    if names is None:
        return rows
    names = list(names)
    if not names:
        return rows.limit(0)
    return rows.where(F.col(column).isin(names))
