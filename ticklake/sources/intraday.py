"""Consolidating monthly intraday slices into validated bar tables.

A series is ``(symbol, venue, interval_min)``.  Slices arrive newest first,
may be loaded twice and may restate bars; none of that matters here because
every step is keyed by series and bar time, never by row order.  Work is
partitioned by series, and a hot symbol spreads over its venues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.columns import nan_to_null
from ticklake.operators.calendar import DAY_CLOSE_MINUTE, DAY_OPEN_MINUTE, early_closes, sessions
from ticklake.operators.prepare import latest_version
from ticklake.sources.tables import check_schema, expected_schema
from ticklake.sources.writers import store_by, write_partitions

SERIES = ["symbol", "venue", "interval_min"]
BAR_KEY = SERIES + ["bar_time"]
PRICE_COLS = ["open", "high", "low", "close"]
VALUE_COLS = PRICE_COLS + ["volume"]


def minute_of_day(ts_col: str = "bar_time"):
    return F.hour(ts_col) * 60 + F.minute(ts_col)


def invalid_reason(cal: DataFrame):
    """Column expression naming why a bar is invalid (null when valid); needs ``_session``."""
    mod = minute_of_day()
    on_grid = ((F.second("bar_time") == 0)
               & (F.date_trunc("second", "bar_time") == F.col("bar_time"))
               & (mod >= DAY_OPEN_MINUTE) & (mod < DAY_CLOSE_MINUTE)
               & (((mod - DAY_OPEN_MINUTE) % F.col("interval_min")) == 0))
    return (F.when(~on_grid, F.lit("off_grid"))
            .when(~F.col("_session"), F.lit("not_a_session"))
            .when(F.coalesce(F.col("high") < F.col("low"), F.lit(False)), F.lit("high_below_low")))


def with_validity(quotes: DataFrame, cal: DataFrame) -> DataFrame:
    """Landed rows with NaN read as null and an ``invalid_reason`` column."""
    q = quotes.withColumns({c: nan_to_null(c) for c in PRICE_COLS})
    s = F.broadcast(sessions(cal).select(F.col("date").alias("_d"), F.lit(True).alias("_session")))
    q = q.join(s, F.to_date("bar_time") == s["_d"], "left").drop("_d") \
        .withColumn("_session", F.coalesce("_session", F.lit(False)))
    return q.withColumn("invalid_reason", invalid_reason(cal)).drop("_session")


def valid_bars(quotes: DataFrame, cal: DataFrame) -> DataFrame:
    """Valid bars, latest landing per series and bar time, with ``n_versions``."""
    v = with_validity(quotes, cal).where(F.col("invalid_reason").isNull())
    kept = latest_version(v, BAR_KEY, "landed_at", VALUE_COLS + ["slice_name"], versions_col="n_versions")
    return kept.select(*BAR_KEY, *VALUE_COLS, "slice_name", "n_versions")


def quarantine(quotes: DataFrame, cal: DataFrame) -> DataFrame:
    """Every landed row that fails validation, with its reason."""
    return with_validity(quotes, cal).where(F.col("invalid_reason").isNotNull())


def land_intraday_slices(quotes: DataFrame, cal: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Schema-check, consolidate and write bars by symbol and slice; quarantine the rest."""
    quotes = check_schema(quotes, expected_schema("intraday_quotes"), "intraday_quotes")
    write_partitions(quarantine(quotes, cal), quarantine_path, ["symbol", "slice_name"])
    return store_by(valid_bars(quotes, cal), table_path, ["symbol", "slice_name"])


def slot_count(close_min, iv):
    """Bar slots of length ``iv`` starting at 05:00 and before ``close_min``."""
    full = F.floor(F.lit(DAY_CLOSE_MINUTE - DAY_OPEN_MINUTE) / iv)
    needed = F.ceil((F.least(close_min, F.lit(DAY_CLOSE_MINUTE)) - DAY_OPEN_MINUTE) / iv)
    return F.greatest(F.lit(0), F.least(full, needed)).cast("int")


def session_closes(cal: DataFrame, closures: DataFrame, market: str = "EQ") -> DataFrame:
    """``(date, day_no, close_min)`` for every session; 21:00 unless an early close."""
    return (sessions(cal).join(F.broadcast(early_closes(closures, market)), "date", "left")
            .select("date", "day_no", F.coalesce("close_time", F.lit(DAY_CLOSE_MINUTE)).alias("close_min")))


def expected_bars_between(bounds: DataFrame, keys: list[str], iv_col: str, cal: DataFrame,
                          closures: DataFrame) -> DataFrame:
    """Grid bars per series and session between each series' ``_first`` and ``_last`` bar.

    Counts are arithmetic on the slot grid, so no per-slot rows are built.
    Returns ``keys + (date, expected)``.
    """
    sc = F.broadcast(session_closes(cal, closures))
    nos = F.broadcast(cal.select(F.col("date").alias("_d"), F.col("day_no").alias("_no"),
                                 F.col("is_trading_day").alias("_open")))
    b = (bounds.withColumn("_fd", F.to_date("_first")).withColumn("_ld", F.to_date("_last"))
         .join(nos.withColumnRenamed("_d", "_fd").withColumnRenamed("_no", "_fno")
               .withColumnRenamed("_open", "_fopen"), "_fd")
         .join(nos.withColumnRenamed("_d", "_ld").withColumnRenamed("_no", "_lno").drop("_open"), "_ld")
         .withColumn("_start", F.when(F.col("_fopen"), F.col("_fno")).otherwise(F.col("_fno") + 1)))
    carried = keys + ([] if iv_col in keys else [iv_col])
    per = b.where(F.col("_start") <= F.col("_lno")).select(
        *carried, "_first", "_last", "_fd", "_ld",
        F.explode(F.sequence("_start", "_lno")).alias("day_no"))
    per = per.join(sc, "day_no")
    iv = F.col(iv_col)
    n = slot_count(F.col("close_min"), iv)
    k_lo = F.when(F.col("date") == F.col("_fd"),
                  F.ceil((minute_of_day("_first") - DAY_OPEN_MINUTE) / iv)).otherwise(F.lit(0))
    k_hi = F.when(F.col("date") == F.col("_ld"),
                  F.least(n, F.floor((minute_of_day("_last") - DAY_OPEN_MINUTE) / iv) + 1)).otherwise(n)
    return per.select(*keys, "date", F.greatest(F.lit(0), k_hi - k_lo).cast("bigint").alias("expected"))


def slice_name_of(date_col: str, first_year: int):
    """Vendor slice label of a date: 'y<k>m<MM>' with k counted from ``first_year``."""
    return F.format_string("y%dm%02d", F.year(date_col) - F.lit(first_year - 1), F.month(date_col))
