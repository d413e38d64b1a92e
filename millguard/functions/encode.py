"""JSON message encoding with explicit nulls and full-precision timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keep null fields as `null` and write times as ISO-8601 with microseconds
# and a numeric UTC offset, e.g. 2026-03-02T00:19:26.313582+00:00.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}


def encode_json(*cols: Column) -> Column:
    """One UTF-8 JSON object per row, from the given (named) columns."""
    return F.encode(F.to_json(F.struct(*cols), JSON_OPTIONS), "UTF-8")
