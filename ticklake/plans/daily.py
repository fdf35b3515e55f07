"""Jobs over the clean daily bars: landing, panels, checks, differences, splits and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticklake.functions.columns import is_missing, nan_to_null
from ticklake.operators import calendar as cal_ops
from ticklake.operators import prepare as prep
from ticklake.operators.features import boxcox_fit, date_features as date_feature_cols, fourier_terms
from ticklake.plans.calendars import LOOKBACK_YEARS
from ticklake.plans.common import HISTORY_START, HORIZON_END, clean_daily, close_series, equity_calendar, table
from ticklake.session import work_dir
from ticklake.sources.daily import DAILY_VALUE_COLS, daily_quarantine, futures_with_next_session, land_daily_quotes
from ticklake.sources.writers import store_by

KEYS = ["symbol"]
TS = "trade_date"


def ingest_daily_quotes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store clean daily bars by symbol, and rejected rows beside them, and return the clean table.

    The latest landing wins and gaps are filled by position.  Both tables go
    to ``root``, a fresh work folder if not given.
    """
    root = root or work_dir(spark, "daily-quotes")
    return land_daily_quotes(table(spark, data_dir, "daily_quotes"), equity_calendar(spark, data_dir),
                             f"{root}/clean", f"{root}/quarantine")


def stored_daily_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store clean and rejected daily rows and return both as read back, told apart by ``table_name``.

    Clean rows have no ``landed_at`` and no ``reason``; rejected rows keep
    their values as landed.  A rerun with the same ``root`` replaces the
    symbols it holds.
    """
    root = root or work_dir(spark, "daily-tables")
    raw, cal = table(spark, data_dir, "daily_quotes"), equity_calendar(spark, data_dir)
    clean = land_daily_quotes(raw, cal, f"{root}/clean", f"{root}/quarantine")
    rejected = spark.read.schema(daily_quarantine(raw, cal).schema).parquet(f"{root}/quarantine")
    columns = ["table_name", "symbol", "trade_date", *DAILY_VALUE_COLS, "filled", "landed_at", "reason"]
    kept = (clean.withColumn("table_name", F.lit("clean")).withColumn("landed_at", F.lit(None).cast("timestamp"))
            .withColumn("reason", F.lit(None).cast("string")))
    rejected = (rejected.withColumn("table_name", F.lit("quarantine")).withColumn("filled", F.lit(False))
                .withColumn("volume", F.col("volume").cast("double")))
    return kept.select(*columns).unionByName(rejected.select(*columns))


def history_slices(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store one slice of clean daily bars per lookback and symbol, and return them read back.

    Lookbacks end at the calendar's last session.  Each session is first
    matched with the lookbacks that hold it, so bars meet a small table by date.
    """
    cal = equity_calendar(spark, data_dir)
    last = cal_ops.sessions(cal).agg(F.max("date").alias("as_of"))
    ranges = cal_ops.lookback_range(last, LOOKBACK_YEARS, cal, HISTORY_START)
    days = ranges.select("label", F.explode(F.sequence("start", "end")).alias("trade_date"))
    w = Window.partitionBy("label", "symbol").orderBy("trade_date")
    cut = (clean_daily(spark, data_dir).join(F.broadcast(days), "trade_date")
           .withColumn("row_index", (F.row_number().over(w) - 1).cast("bigint"))
           .select("label", "symbol", "trade_date", "row_index", *DAILY_VALUE_COLS))
    return store_by(cut, f"{root or work_dir(spark, 'history-slices')}/slices", ["label", "symbol"])


def history_with_forecast(spark: SparkSession, data_dir: str, h: int = 52) -> DataFrame:
    """Each symbol's closes followed by a drift forecast of the next h sessions with 95% bands."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    closes = (close_series(spark, data_dir).withColumn("_d", F.col("close") - F.lag("close").over(w))
              .withColumn("row_index", (F.row_number().over(w) - 1).cast("bigint")))
    none = F.lit(None).cast("double")
    actual = closes.select("symbol", F.col("trade_date").alias("ts"), "row_index", F.lit("actual").alias("kind"),
                           F.col("close").alias("value"), none.alias("lower"), none.alias("upper"))
    ends = closes.groupBy("symbol").agg(
        F.max("trade_date").alias("last_date"), F.count(F.lit(1)).alias("n"), F.max_by("close", "trade_date").alias("_c"),
        F.avg("_d").alias("_m"), F.stddev_samp("_d").alias("_s")).where("n >= 3")
    ahead = cal_ops.future_dates(ends, ["symbol", "_c", "_m", "_s"], "last_date", "n", h,
                                 equity_calendar(spark, data_dir, end=HORIZON_END))
    value = F.col("_c") + F.col("step") * F.col("_m")
    half = F.lit(1.959964) * F.col("_s") * F.sqrt("step")
    return actual.unionByName(ahead.select("symbol", "ts", "row_index", F.lit("forecast").alias("kind"),
                                           value.alias("value"), (value - half).alias("lower"),
                                           (value + half).alias("upper")))


def to_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long panel with one series per symbol and bar field."""
    return prep.to_series(clean_daily(spark, data_dir), ["symbol"], "trade_date", DAILY_VALUE_COLS)


def filter_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed daily rows with a missing price or volume, naming the missing columns."""
    raw = table(spark, data_dir, "daily_quotes")
    names = F.filter(F.array(*[F.when(is_missing(c), F.lit(c)) for c in DAILY_VALUE_COLS]),
                     lambda x: x.isNotNull())
    return raw.select("symbol", "trade_date", "landed_at", names.alias("missing")).where(F.size("missing") > 0)


def validate_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, repeat, calendar, range and null-close violations per symbol.

    Exact repeats are folded first (one group per distinct row with its
    multiplicity), so each later aggregate sees one row per distinct row.
    """
    raw = table(spark, data_dir, "daily_quotes")
    cal = equity_calendar(spark, data_dir)
    s = F.broadcast(cal_ops.sessions(cal).select(F.col("date").alias(TS), F.lit(True).alias("_on")))
    hi, lo, cl = nan_to_null("high"), nan_to_null("low"), nan_to_null("close")
    bad = F.coalesce(hi < lo, F.lit(False)) | F.coalesce((cl < lo) | (cl > hi), F.lit(False))
    rows = (raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_c"))
            .join(s, TS, "left")
            .withColumn("_off", F.col("_on").isNull())
            .withColumn("_bad", bad)
            .withColumn("_nullc", is_missing("close")))
    per_key = rows.groupBy("symbol", TS).agg(
        F.count(F.lit(1)).alias("_distinct"), F.sum("_c").alias("_rows"),
        F.sum(F.when(F.col("_off"), F.col("_c")).otherwise(0)).alias("_off"),
        F.sum(F.when(F.col("_bad"), F.col("_c")).otherwise(0)).alias("_bad"),
        F.sum(F.when(F.col("_nullc"), F.col("_c")).otherwise(0)).alias("_nullc"))
    out = per_key.groupBy("symbol").agg(
        F.count_if(F.col("_distinct") > 1).alias("dup_keys"),
        (F.sum("_rows") - F.sum("_distinct")).cast("bigint").alias("repeats"),
        F.sum("_off").cast("bigint").alias("off_calendar"),
        F.sum("_bad").cast("bigint").alias("bad_range"),
        F.sum("_nullc").cast("bigint").alias("null_close"))
    counts = ["dup_keys", "repeats", "off_calendar", "bad_range", "null_close"]
    ok = F.lit(True)
    for c in counts:
        ok = ok & (F.col(c) == 0)
    return out.withColumn("ok", ok)


def difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and second differences of each clean close series."""
    return prep.difference(close_series(spark, data_dir), KEYS, TS, "close", 2)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological 80/20 split of each close series, half-even rounding."""
    return prep.time_split(close_series(spark, data_dir), KEYS, TS, 0.8).select(
        "symbol", "trade_date", "row_index", "part")


def direction_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.direction_label(close_series(spark, data_dir), KEYS, TS, "close").select(
        "symbol", "trade_date", "label")


def slice_rows(spark: SparkSession, data_dir: str, n: int = 252) -> DataFrame:
    """The last n sessions of every close series, re-indexed oldest first."""
    return prep.slice_rows(close_series(spark, data_dir), KEYS, TS, n).select(
        "symbol", "trade_date", "row_index", "close")


def drop_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.drop_peak(close_series(spark, data_dir), KEYS, TS, "close").select("symbol", "trade_date", "close")


def union_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot closes first, futures closes (smallest root per underlying) where spot is absent."""
    cal = equity_calendar(spark, data_dir)
    spot = close_series(spark, data_dir).select(
        "symbol", F.col("trade_date").alias("ts"), F.col("close").alias("value"),
        F.lit("spot").alias("source"), F.lit(1).alias("priority"), F.lit("").alias("root"))
    s = F.broadcast(cal_ops.sessions(cal).select(F.col("date").alias("trade_date")))
    fut = (table(spark, data_dir, "futures_daily").join(s, "trade_date")
           .where(nan_to_null("f_close").isNotNull())
           .select(F.col("underlying").alias("symbol"), F.col("trade_date").alias("ts"),
                   F.col("f_close").alias("value"), F.lit("future").alias("source"),
                   F.lit(2).alias("priority"), "root"))
    return prep.union_dedup([spot, fut], ["symbol", "ts"], "priority", ["root"]).select(
        "symbol", "ts", "value", "source")


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_feature_cols(clean_daily(spark, data_dir).select("symbol", "trade_date"), "trade_date")


FOURIER_TERMS = [(252, 2), (5, 1)]


def fourier_features(spark: SparkSession, data_dir: str, h: int = 20) -> DataFrame:
    """Yearly and weekly sine/cosine terms by row number, continued into h future sessions."""
    closes = close_series(spark, data_dir)
    w = Window.partitionBy("symbol").orderBy("trade_date")
    hist = closes.select("symbol", F.col("trade_date").alias("ts"), F.row_number().over(w).cast("bigint").alias("t"))
    last = closes.groupBy("symbol").agg(F.max("trade_date").alias("last_date"), F.count(F.lit(1)).alias("n"))
    cal = equity_calendar(spark, data_dir, end=HORIZON_END)
    fut = cal_ops.future_dates(last, ["symbol"], "last_date", "n", h, cal) \
        .select("symbol", "ts", (F.col("row_index") + 1).alias("t"))
    return fourier_terms(hist.unionByName(fut), "t", FOURIER_TERMS)


def boxcox_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-Cox transform of each positive volume series, lambda by profile likelihood on a grid."""
    vol = clean_daily(spark, data_dir).where(F.col("volume") > 0) \
        .select("symbol", "trade_date", F.col("volume").alias("value"))
    return boxcox_fit(vol, ["symbol"], "value").select("symbol", "trade_date", "lambda", "value", "transformed")


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    c = close_series(spark, data_dir)
    log_close = F.when(F.col("close") > 0, F.log(F.col("close")))
    return c.select("symbol", "trade_date", log_close.alias("log_close")).withColumn("back", F.exp("log_close"))


def ingest_futures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Futures bars on equity sessions, each paired with the underlying's next-session bar."""
    cal = equity_calendar(spark, data_dir)
    return futures_with_next_session(table(spark, data_dir, "futures_daily"), clean_daily(spark, data_dir), cal)

