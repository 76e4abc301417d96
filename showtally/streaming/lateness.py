"""Allowed lateness for plays in hourly aggregations."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from showtally.functions.dates import hour_start

ALLOWED_LATENESS_HOURS = 72


def is_timely(lateness_hours: int = ALLOWED_LATENESS_HOURS) -> Column:
    """Return whether a play was loaded 0 to `lateness_hours` hours after its event hour began.

    The check uses only the row itself, so results do not depend on batch boundaries and a
    far-future timestamp cannot advance a watermark.
    """
    hour = col("epoch_hour")
    return col("loaded_at").between(hour_start(hour), hour_start(hour + lateness_hours))
