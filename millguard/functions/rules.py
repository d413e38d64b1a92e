"""Business rules: feature flags, alert reasons, health statuses and banners.

The thresholds are the application's constants:
- rpm above 2500 is anomalous; tool wear of 200 minutes or more is a wear risk;
- torque above 60 Nm alerts 'High Torque', then wear above 200 alerts
  'High Tool Wear' (so wear of exactly 200 sets the feature flag but not the
  alert);
- a probability above 0.5 is flagged as a failure; on the dashboard above 0.7
  is CRITICAL and above 0.5 WARNING.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millguard.functions.numeric import round_to

HIGH_SPEED_RPM = 2500
CRITICAL_WEAR_MIN = 200
HIGH_TORQUE_NM = 60
HIGH_WEAR_ALERT_MIN = 200
FAILURE_THRESHOLD = 0.5
WARNING_THRESHOLD = 0.5
CRITICAL_THRESHOLD = 0.7


def high_speed_flag(rpm: Column, limit: float = HIGH_SPEED_RPM) -> Column:
    """1.0 when rpm > limit, else 0.0; a missing rpm gives 0.0."""
    return F.when(rpm > F.lit(limit), F.lit(1.0)).otherwise(F.lit(0.0))


def critical_wear_flag(wear: Column, limit: float = CRITICAL_WEAR_MIN) -> Column:
    """1.0 when wear >= limit, else 0.0; missing wear gives 0.0."""
    return F.when(wear >= F.lit(limit), F.lit(1.0)).otherwise(F.lit(0.0))


def failure_flag(p: Column, threshold: float = FAILURE_THRESHOLD) -> Column:
    """1 when the (unrounded) probability is above the threshold, else 0; NULL stays NULL."""
    return F.when(p.isNotNull(), (p > F.lit(threshold)).cast("int"))


def alert_reason(torque: Column, wear: Column) -> Column:
    """First match wins: 'High Torque', then 'High Tool Wear', else 'Normal' (NULLs included)."""
    return (
        F.when(torque > F.lit(HIGH_TORQUE_NM), F.lit("High Torque"))
        .when(wear > F.lit(HIGH_WEAR_ALERT_MIN), F.lit("High Tool Wear"))
        .otherwise(F.lit("Normal"))
    )


def health_status(p: Column) -> Column:
    """CRITICAL above 0.7, WARNING above 0.5, else HEALTHY; NULL for a NULL probability."""
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p > F.lit(CRITICAL_THRESHOLD), F.lit("CRITICAL"))
        .when(p > F.lit(WARNING_THRESHOLD), F.lit("WARNING"))
        .otherwise(F.lit("HEALTHY"))
    )


def alert_message(p: Column) -> Column:
    """'Probability: 0.NN' above 0.5 (half-to-even at two decimals), else 'System Stable'."""
    shown = F.format_string("Probability: %.2f", round_to(p, 2))
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p > F.lit(WARNING_THRESHOLD), shown)
        .otherwise(F.lit("System Stable"))
    )


def alert_severity(p: Column) -> Column:
    """'danger' above 0.7, 'warning' above 0.5, else 'success'; NULL for NULL."""
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p > F.lit(CRITICAL_THRESHOLD), F.lit("danger"))
        .when(p > F.lit(WARNING_THRESHOLD), F.lit("warning"))
        .otherwise(F.lit("success"))
    )


def stream_alert_status(p: Column) -> Column:
    """The stream scorer's label: flagged rows are a critical failure risk."""
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p > F.lit(FAILURE_THRESHOLD), F.lit("CRITICAL FAILURE RISK"))
        .otherwise(F.lit("Normal Operations"))
    )
