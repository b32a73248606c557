"""Zone-free literals for the zone-less timestamps of the landed data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime) -> Column:
    """A timestamp_ntz literal. Built from text, so the session time zone never shifts it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
