"""The raw sensor export: reading, de-duplicating and completeness checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millguard.functions.numeric import as_double, as_long
from millguard.schemas import READING_COLUMNS, READINGS, SENSORS_K
from millguard.sources.tables import path_exists, read_table


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with its declared schema (extra columns are dropped)."""
    return read_table(spark, data_dir, "readings", READINGS)


# Header names of the raw sensor export (the public AI4I 2020 layout), in the
# order of the readings table they map to.
CSV_HEADERS = {
    "udi": "UDI",
    "product_id": "Product ID",
    "type": "Type",
    "air_temperature_k": "Air temperature [K]",
    "process_temperature_k": "Process temperature [K]",
    "rotational_speed_rpm": "Rotational speed [rpm]",
    "torque_nm": "Torque [Nm]",
    "tool_wear_min": "Tool wear [min]",
    "machine_failure": "Machine failure",
    "twf": "TWF",
    "hdf": "HDF",
    "pwf": "PWF",
    "osf": "OSF",
    "rnf": "RNF",
}


#: Quoted text may hold quotes (doubled), commas and line breaks.
CSV_FORMAT = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"'}


def read_export_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """The raw export as one or more headered CSV files, in the readings schema.

    Columns are bound by header name, not position (an explicit CSV schema
    would bind by position and ignore the header): every column is read as
    text and converted with NULL-on-failure casts, so one malformed value does
    not fail the job. Missing optional columns become NULL; extra columns are
    ignored; the files must exist. Files whose columns are in another order are
    read on their own. Because text may hold line breaks, each file is read by one
    task: deliver a large export as many files."""
    by_header: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        if not path_exists(spark, path):
            raise FileNotFoundError(f"export {path} not found")
        header = tuple(spark.read.options(**CSV_FORMAT).csv(path).columns)
        by_header.setdefault(header, []).append(path)
    return reduce(DataFrame.union, (_in_schema(spark.read.options(**CSV_FORMAT).csv(p)) for p in by_header.values()))


def _in_schema(raw: DataFrame) -> DataFrame:
    """The columns of the readings schema, by header name, from columns of text."""
    cols = []
    for field in READINGS.fields:
        header = CSV_HEADERS[field.name]
        if header not in raw.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(f"`{header}`")
        if isinstance(field.dataType, T.StringType):
            cols.append(c.alias(field.name))
        elif isinstance(field.dataType, T.DoubleType):
            cols.append(as_double(c).alias(field.name))
        else:
            cols.append(as_long(c).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def is_complete(cols: list[str] = SENSORS_K) -> Column:
    """True when every listed sensor is present and not NaN."""
    checks = []
    for c in cols:
        checks.append(F.col(c).isNotNull())
        if c.endswith("_k") or c == "torque_nm" or c.endswith("_c"):
            checks.append(~F.isnan(F.col(c)))
    return reduce(lambda a, b: a & b, checks)


def udi_versions(readings: DataFrame) -> DataFrame:
    """Per udi: the smallest and largest version of its row, and whether they differ.

    One shuffle on udi with map-side partial aggregation, so a udi repeated
    millions of times collapses before the exchange. Exact repeats of a row
    are one version; a udi whose versions differ (a corrected re-export) is
    ambiguous."""
    others = [c for c in READING_COLUMNS if c != "udi"]
    row = F.struct(*[F.col(c) for c in others])
    return (
        readings.groupBy("udi")
        .agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
        .withColumn("conflicting", ~F.col("lo").eqNullSafe(F.col("hi")))
    )


def unique_readings(readings: DataFrame) -> DataFrame:
    """Each distinct row once, leaving out every udi that has two different rows."""
    return (
        udi_versions(readings)
        .where(~F.col("conflicting"))
        .select("udi", "lo.*")
    )


def eligible_readings(readings: DataFrame, labeled: bool = False) -> DataFrame:
    """Unique readings with all five sensors present (and a label if asked)."""
    cond = is_complete()
    if labeled:
        cond = cond & F.col("machine_failure").isNotNull()
    return unique_readings(readings).where(cond)


def quarantined_readings(readings: DataFrame) -> DataFrame:
    """Distinct rows the ingest job rejects, with the first matching reason:
    'conflicting_udi' for every version of an ambiguous udi, else 'incomplete'."""
    conflicts = udi_versions(readings).select("udi", "conflicting")
    return (
        readings.distinct()
        .join(conflicts, "udi")
        .withColumn(
            "reason",
            F.when(F.col("conflicting"), F.lit("conflicting_udi"))
            .when(~is_complete(), F.lit("incomplete")),
        )
        .where(F.col("reason").isNotNull())
        .select(*READING_COLUMNS, "reason")
    )
