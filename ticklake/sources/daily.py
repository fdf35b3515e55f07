"""Landing daily bars and futures bars onto the equity trading calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.operators.calendar import sessions
from ticklake.operators.prepare import (align_to_sessions, interpolate_by_position,
                                        latest_version, nan_as_null)
from ticklake.sources.writers import store_by

DAILY_PRICE_COLS = ["open", "high", "low", "close", "adj_close"]
DAILY_VALUE_COLS = DAILY_PRICE_COLS + ["volume"]
FUTURES_PRICE_COLS = ["f_open", "f_high", "f_low", "f_close"]
FUTURES_VALUE_COLS = FUTURES_PRICE_COLS + ["f_volume"]


def _on_sessions(df: DataFrame, date_col: str, cal: DataFrame) -> DataFrame:
    s = F.broadcast(sessions(cal).select(F.col("date").alias(date_col)).withColumn("_session", F.lit(True)))
    return df.join(s, date_col, "left").withColumn("_session", F.coalesce("_session", F.lit(False)))


def daily_quarantine(daily: DataFrame, cal: DataFrame) -> DataFrame:
    """Distinct landed daily rows dated on days that are not sessions, with a reason.

    The reason is ``closed_day`` within the calendar's span and ``outside_calendar`` beyond it.
    """
    days = F.broadcast(cal.select(F.col("date").alias("trade_date"), "is_trading_day"))
    return (nan_as_null(daily, DAILY_PRICE_COLS).join(days, "trade_date", "left")
            .where(~F.coalesce("is_trading_day", F.lit(False)))
            .withColumn("reason", F.when(F.col("is_trading_day").isNull(), "outside_calendar").otherwise("closed_day"))
            .select(*daily.columns, "reason").distinct())


def clean_daily_quotes(daily: DataFrame, cal: DataFrame) -> DataFrame:
    """Clean daily bars on the session calendar.

    NaN reads as null; per (symbol, trade_date) the latest landing wins and
    exact repeats collapse; rows on non-sessions are dropped.  Each symbol then
    has one row per session from its first to its last remaining date, value
    columns filled by linear interpolation by row position, volume as DOUBLE.
    ``filled`` marks rows without a source row.
    """
    latest = latest_version(nan_as_null(daily, DAILY_PRICE_COLS), ["symbol", "trade_date"],
                            "landed_at", DAILY_VALUE_COLS)
    kept = _on_sessions(latest, "trade_date", cal).where(F.col("_session")).drop("_session", "landed_at")
    aligned = align_to_sessions(kept, ["symbol"], "trade_date", cal)
    filled = interpolate_by_position(aligned, ["symbol"], "trade_date", DAILY_VALUE_COLS, as_double=["volume"])
    return filled.select("symbol", "trade_date", *DAILY_VALUE_COLS, F.col("_filled").alias("filled"))


def land_daily_quotes(daily: DataFrame, cal: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write the clean table partitioned by symbol (replacing those symbols) and the quarantine.

    Rerunning after a stop rewrites the same partitions with the same rows.
    """
    store_by(daily_quarantine(daily, cal), quarantine_path, ["symbol"])
    return store_by(clean_daily_quotes(daily, cal), table_path, ["symbol"])


def clean_closes(clean: DataFrame) -> DataFrame:
    """Per symbol, the non-null closes of the clean table in session order."""
    return clean.where(F.col("close").isNotNull()).select("symbol", "trade_date", "close")


def clean_futures(futures: DataFrame, cal: DataFrame) -> DataFrame:
    """Futures bars on equity sessions, aligned per root and filled by position."""
    f = nan_as_null(futures, FUTURES_PRICE_COLS)
    kept = _on_sessions(f, "trade_date", cal).where(F.col("_session")).drop("_session")
    # One row per root and date is promised; the underlying is constant per root.
    aligned = align_to_sessions(kept.drop("underlying"), ["root"], "trade_date", cal)
    under = kept.groupBy("root").agg(F.min("underlying").alias("underlying"))
    filled = interpolate_by_position(aligned, ["root"], "trade_date", FUTURES_VALUE_COLS, as_double=["f_volume"])
    return filled.join(under, "root").select("root", "underlying", "trade_date", *FUTURES_VALUE_COLS)


def futures_with_next_session(futures: DataFrame, clean: DataFrame, cal: DataFrame) -> DataFrame:
    """Pair each futures session with the underlying's clean bar on the next session.

    ``next_date`` and ``close`` are null when the underlying has no row then.
    """
    f = clean_futures(futures, cal)
    s = F.broadcast(sessions(cal))
    with_next = (f.join(s.select(F.col("date").alias("trade_date"), F.col("day_no").alias("_no")), "trade_date")
                 .join(s.select(F.col("date").alias("_next"), (F.col("day_no") - 1).alias("_no")), "_no", "left")
                 .drop("_no"))
    spot = clean.select(F.col("symbol").alias("underlying"), F.col("trade_date").alias("_next"),
                        F.col("trade_date").alias("next_date"), "close")
    return (with_next.join(spot, ["underlying", "_next"], "left")
            .select("root", "underlying", "trade_date", *FUTURES_VALUE_COLS, "next_date", "close"))
