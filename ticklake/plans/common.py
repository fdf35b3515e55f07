"""Inputs shared by the jobs: the landed tables, calendars and clean daily series.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet file per
landed table.  Calendars are rebuilt from the closure table on each run; they
are small and their size is fixed by the date span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.operators.calendar import trading_calendar
from ticklake.session import ship_package
from ticklake.sources.daily import clean_closes, clean_daily_quotes
from ticklake.sources.tables import read_table

# The landed history starts in 1993; calendars count sessions from 1 January.
CALENDAR_START = "1993-01-01"
HISTORY_START = "1993-01-29"
HISTORY_END = "2021-12-31"
# Calendars that must reach past the history (forecast horizons) run this far.
HORIZON_END = "2031-12-31"
# Intraday deliveries cover this window; slice 'y1mMM' is a month of its first year.
INTRADAY_START = "2020-01-02"
INTRADAY_END = "2021-12-31"
INTRADAY_FIRST_YEAR = 2020


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table; also ships this package to the workers of the session."""
    ship_package(spark)
    return read_table(spark, data_dir, name)


_CALENDARS: dict[tuple, DataFrame] = {}


def equity_calendar(spark: SparkSession, data_dir: str, end: str = HISTORY_END,
                    market: str = "EQ") -> DataFrame:
    """The market's calendar, cached once per session, closure table and end date.

    Every job joins it several times; it is a small dimension (bounded by
    its date span), so keeping it in executor memory saves rebuilding it in
    each branch of a plan.  A lost cached block is rebuilt from its lineage.
    """
    key = (id(spark), spark.sparkContext.applicationId, data_dir, end, market)
    cal = _CALENDARS.get(key)
    if cal is None:
        cal = trading_calendar(spark, table(spark, data_dir, "exchange_closures"), market, CALENDAR_START,
                               end).cache()
        _CALENDARS[key] = cal
    return cal


def clean_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean daily bar table (see ``clean_daily_quotes``)."""
    return clean_daily_quotes(table(spark, data_dir, "daily_quotes"), equity_calendar(spark, data_dir))


def close_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the non-null clean closes: ``(symbol, trade_date, close)``."""
    return clean_closes(clean_daily(spark, data_dir))
