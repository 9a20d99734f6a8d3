"""Timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 24 * 3600 * 10**6


def utc_day(timestamp: str) -> Column:
    micros = f"unix_micros({timestamp})"
    return F.expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {DAY_MICROS})) div {DAY_MICROS}))"
    )
