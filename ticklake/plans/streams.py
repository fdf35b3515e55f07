"""Streaming jobs: hourly consolidated intraday bars and current rate values.

Each job reads the landed table as a file stream, processes everything
available now, and returns the output table it maintains.  Output, state
and stream checkpoints live in a fresh folder under the session's shared
checkpoint root; passing the same folders again resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.plans.common import equity_calendar
from ticklake.session import is_folder, ship_package, work_dir
from ticklake.streaming.intraday import run_hourly_stream
from ticklake.streaming.rates import run_rates_stream


def _landed(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern of a landed table, which is a file or a folder of files."""
    if is_folder(spark, f"{data_dir}/{name}.parquet"):
        return f"{data_dir}/{name}.parquet", "*.parquet"
    return data_dir, f"{name}*.parquet"


def stream_intraday_hourly(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hourly bars per symbol across venues, maintained from the landed intraday rows."""
    ship_package(spark)
    root = root or work_dir(spark, "intraday-hourly")
    return run_hourly_stream(spark, *_landed(spark, data_dir, "intraday_quotes"),
                             equity_calendar(spark, data_dir), f"{root}/hourly", f"{root}/state",
                             f"{root}/checkpoint")


def stream_latest_rates(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Latest value per rate series and date, with version counts and revision flags."""
    ship_package(spark)
    root = root or work_dir(spark, "latest-rates")
    return run_rates_stream(spark, *_landed(spark, data_dir, "rate_observations"), f"{root}/current",
                            f"{root}/state", f"{root}/checkpoint")
