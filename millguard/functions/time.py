"""UTC calendar arithmetic that does not depend on the session time zone.

Spark timestamps are instants; ``to_date`` and ``date_trunc`` render them in
the session time zone. The log's days and hours are UTC days and hours, so
they are computed from microseconds since the epoch instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000
_HOUR_MICROS = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_HOUR_MICROS)) * F.lit(_HOUR_MICROS))
