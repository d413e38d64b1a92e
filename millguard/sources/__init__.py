"""Readers and writers for the sensor export, telemetry, prediction log and model."""
