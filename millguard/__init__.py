"""millguard: machine-failure risk analytics on Spark.

Cleans machine sensor readings, derives the eight model features, trains and
evaluates a class-weighted boosted-tree model, scores whole tables and live
telemetry streams with one feature definition, keeps an append-only
prediction log, explains every score feature by feature (path-dependent tree
Shapley values) and reports health statuses and alerts.

Everything is expressed with DataFrames, Spark SQL functions, MLlib and
Structured Streaming; Python runs on executors only for the Shapley kernel.
"""

__version__ = "0.1.0"
