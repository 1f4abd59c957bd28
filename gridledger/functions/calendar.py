"""Calendar buckets for trend rollups.

Each bucket is labelled by its first day as a DATE: weeks run Monday to
Sunday, months start on the 1st and years on 1 January.  A week's label can
fall before a filter's start or in the previous year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = {
    "daily": None,
    "weekly": "week",
    "monthly": "month",
    "yearly": "year",
}

# Output column name of each grain's bucket label.
BUCKET_COLUMNS = {"daily": "period", "weekly": "week", "monthly": "month", "yearly": "year"}


def normalise_grain(grain: str) -> str:
    key = grain.strip().lower()
    if key not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {sorted(GRAINS)}")
    return key


def bucket_start(day: Column, grain: str) -> Column:
    """First day of the bucket holding ``day``; ``trunc`` keeps it a DATE."""
    unit = GRAINS[normalise_grain(grain)]
    return day if unit is None else F.trunc(day, unit)
