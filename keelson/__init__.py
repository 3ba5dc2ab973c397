"""Keelson: vessel telemetry analytics on Spark.

Turns nested JSON telemetry messages into position and reading tables and
answers fleet-wide questions about them (tracks, distances, time series,
latest positions, throttling, registry and broker access) as DataFrame jobs.
"""

__version__ = "0.1.0"
