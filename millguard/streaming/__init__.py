"""Structured Streaming jobs: scoring telemetry as it arrives, delivering it
to the prediction log and topic exactly once, landing telemetry, alerting,
running counts, per-machine status and the live dashboard snapshot."""
