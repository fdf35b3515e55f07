"""ticklake: market time-series analytics as Spark DataFrame jobs.

The library aligns landed price and rate data to exchange calendars, cleans
and consolidates vendor deliveries, builds calendar and seasonal features,
runs series diagnostics, fits and validates ARIMA-family forecasts, backtests
band trading rules against buy-and-hold, and classifies price direction. Every
operator takes and returns lazy DataFrames keyed by series and time, so the
same code runs for one series on a laptop or for many thousands on a cluster.
"""

from ticklake.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
