"""Time literals that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_instant(text: str) -> Column:
    """The instant ``text`` (ISO date and time, read as UTC) as a timestamp literal."""
    moment = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(int(round(moment.timestamp() * 1_000_000))))
