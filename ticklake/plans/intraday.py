"""Intraday bar jobs: consolidation, audit, calendar relabelling, counts and decomposition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticklake.functions.columns import is_missing
from ticklake.operators.calendar import DAY_OPEN_MINUTE, slot_time
from ticklake.plans.common import INTRADAY_FIRST_YEAR, equity_calendar, table
from ticklake.session import work_dir
from ticklake.sources import intraday as src

SERIES = src.SERIES


def _inputs(spark: SparkSession, data_dir: str):
    return (table(spark, data_dir, "intraday_quotes"), equity_calendar(spark, data_dir),
            table(spark, data_dir, "exchange_closures"))


def ingest_intraday_slices(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store valid bars by symbol and slice, and rejected ones beside them, and return the valid ones.

    There is one bar per series and bar time; the latest landing wins.  Both
    tables go to ``root``, a fresh work folder if not given.
    """
    q, cal, _ = _inputs(spark, data_dir)
    root = root or work_dir(spark, "intraday-slices")
    return src.land_intraday_slices(q, cal, f"{root}/bars", f"{root}/quarantine")


def audit_intraday_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness and cleanliness per series and monthly slice."""
    q, cal, closures = _inputs(spark, data_dir)
    slice_key = SERIES + ["slice_name"]
    v = src.with_validity(q, cal)
    # Fold exact repeats: one row per distinct landed row with its multiplicity.
    distinct_rows = v.groupBy(*v.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_key = distinct_rows.groupBy(*slice_key, "bar_time").agg(
        F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(F.col("invalid_reason").isNotNull(), F.col("_c")).otherwise(0)).alias("_invalid"),
        F.max(F.col("invalid_reason").isNull()).alias("_valid"))
    valid_time = F.when(F.col("_valid"), F.col("bar_time"))
    stats = per_key.groupBy(*slice_key).agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        (F.sum("_rows") - F.sum("_distinct")).cast("bigint").alias("repeats"),
        F.count_if(F.col("_distinct") >= 2).cast("bigint").alias("restated"),
        F.sum("_invalid").cast("bigint").alias("invalid"),
        F.count_if(F.col("_valid")).cast("bigint").alias("_valid_times"),
        F.min(valid_time).alias("_first"), F.max(valid_time).alias("_last"))
    # The bounds of a series come from those of its slices, a few rows each.
    series = Window.partitionBy(*SERIES)
    stats = stats.withColumns({"_first": F.min("_first").over(series), "_last": F.max("_last").over(series)})
    # Expected grid bars: each slice row meets the broadcast sessions of its month inside the bounds.
    sc = F.broadcast(src.session_closes(cal, closures)
                     .withColumn("_slice", src.slice_name_of("date", INTRADAY_FIRST_YEAR)))
    fd, ld = F.to_date("_first"), F.to_date("_last")
    days = stats.join(sc, (stats["slice_name"] == sc["_slice"]) & sc["date"].between(fd, ld), "left")
    iv = F.col("interval_min")
    n = src.slot_count(F.col("close_min"), iv)
    k_lo = F.when(F.col("date") == fd, F.ceil((src.minute_of_day("_first") - DAY_OPEN_MINUTE) / iv)).otherwise(F.lit(0))
    k_hi = F.when(F.col("date") == ld, F.least(n, F.floor((src.minute_of_day("_last") - DAY_OPEN_MINUTE) / iv) + 1)) \
        .otherwise(n)
    per_day = F.when(F.col("date").isNotNull(), F.greatest(F.lit(0), k_hi - k_lo))
    out = days.groupBy(*slice_key, "rows", "repeats", "restated", "invalid", "_valid_times").agg(
        F.coalesce(F.sum(per_day), F.lit(0)).cast("bigint").alias("expected"))
    out = out.withColumn("missing", (F.col("expected") - F.col("_valid_times")).cast("bigint"))
    ok = (F.col("rows") > 0) & (F.col("invalid") == 0) & (F.col("missing") == 0)
    return out.withColumn("ok", ok).select(*slice_key, "rows", "repeats", "restated", "invalid",
                                           "expected", "missing", "ok")


def _hourly(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    q, cal, closures = _inputs(spark, data_dir)
    bars = src.valid_bars(q, cal).where(F.col("interval_min") == 60).drop("interval_min")
    return bars, cal, closures


def assign_calendar(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Relabel hourly bars by position onto the session slots between a series' first and last bar.

    A series whose bar count differs from its slot count gets one row with
    ``ok`` false and null position, time and close.  The consolidated hourly
    bars feed several branches (positions, bounds, slot counts), so they are
    written once to a fresh folder under the shared checkpoint root (or
    ``root``) and read back; the landed table is scanned once.
    """
    bars, cal, closures = _hourly(spark, data_dir)
    path = f"{root or work_dir(spark, 'assign-calendar')}/hourly-bars"
    bars.select("symbol", "venue", "bar_time", "close").write.mode("overwrite").parquet(path)
    bars = spark.read.parquet(path)
    keys = ["symbol", "venue"]
    w = Window.partitionBy(*keys).orderBy("bar_time")
    indexed = bars.withColumn("row_index", (F.row_number().over(w) - 1).cast("bigint"))
    bounds = bars.groupBy(*keys).agg(F.min("bar_time").alias("_first"), F.max("bar_time").alias("_last"),
                                     F.count(F.lit(1)).alias("_n"))
    per_day = src.expected_bars_between(bounds.withColumn("_iv", F.lit(60)), keys, "_iv", cal, closures)
    totals = per_day.groupBy(*keys).agg(F.sum("expected").alias("_slots"))
    chk = bounds.join(totals, keys, "left").withColumn("_match", F.col("_n") == F.coalesce("_slots", F.lit(0)))
    good = chk.where("_match").select(*keys, "_first", "_last")
    # Slots of matching series, numbered in time order.
    sc = F.broadcast(src.session_closes(cal, closures))
    days = per_day.join(good, keys).where(F.col("expected") > 0)
    slots = (days.join(sc, "date")
             .withColumn("_k0", F.when(F.to_date("_first") == F.col("date"),
                                       F.ceil((src.minute_of_day("_first") - DAY_OPEN_MINUTE) / 60)).otherwise(0))
             .select(*keys, "date", F.explode(F.sequence(F.col("_k0"), F.col("_k0") + F.col("expected") - 1))
                     .alias("_k"))
             .withColumn("ts", slot_time("date", F.lit(DAY_OPEN_MINUTE) + F.col("_k") * 60)))
    ws = Window.partitionBy(*keys).orderBy("ts")
    slots = slots.withColumn("row_index", (F.row_number().over(ws) - 1).cast("bigint"))
    relabelled = (indexed.join(good.select(*keys), keys)
                  .join(slots.select(*keys, "row_index", "ts"), [*keys, "row_index"])
                  .select(*keys, "row_index", "ts", "close", F.lit(True).alias("ok")))
    failed = chk.where(~F.col("_match")).select(
        *keys, F.lit(None).cast("bigint").alias("row_index"), F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.lit(None).cast("double").alias("close"), F.lit(False).alias("ok"))
    return relabelled.unionByName(failed)


def rows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars per series and date against the slots that session should hold."""
    q, cal, closures = _inputs(spark, data_dir)
    bars = src.valid_bars(q, cal)
    counts = bars.groupBy(*SERIES, F.to_date("bar_time").alias("date")).agg(F.count(F.lit(1)).alias("bars"))
    sc = F.broadcast(src.session_closes(cal, closures).select("date", "close_min"))
    out = counts.join(sc, "date", "left").withColumn(
        "expected", F.when(F.col("close_min").isNull(), F.lit(0))
        .otherwise(src.slot_count(F.col("close_min"), F.col("interval_min"))).cast("bigint"))
    return out.select(*SERIES, "date", "bars", "expected", (F.col("bars") < F.col("expected")).alias("short"))


def resample_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean close of every sub-hourly series, each clock hour from its first to last bar."""
    q, cal, _ = _inputs(spark, data_dir)
    bars = src.valid_bars(q, cal).where(F.col("interval_min") < 60) \
        .withColumn("hour", F.date_trunc("hour", "bar_time").cast("timestamp_ntz"))
    agg = bars.groupBy(*SERIES, "hour").agg(F.avg("close").alias("mean_close"), F.count("close").alias("n"))
    # Each hour with bars also emits the empty hours up to the next hour with bars, so the full
    # grid comes out of one pass over the hourly aggregate, without a second scan or a join.
    nxt = F.lead("hour").over(Window.partitionBy(*SERIES).orderBy("hour"))
    one_hour = F.expr("INTERVAL 1 HOUR")
    filled = (agg.withColumn("_next", nxt)
              .withColumn("_h", F.explode(F.sequence("hour", F.coalesce(F.col("_next") - one_hour, F.col("hour")),
                                                     one_hour))))
    own = F.col("_h") == F.col("hour")
    return filled.select(*SERIES, F.col("_h").alias("hour"), F.when(own, F.col("mean_close")).alias("mean_close"),
                         F.when(own, F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("n"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or NaN values per symbol and value column of the landed intraday rows."""
    q = table(spark, data_dir, "intraday_quotes")
    cols = src.VALUE_COLS
    g = q.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"),
                                *[F.count_if(is_missing(F.col(c).cast("double"))).alias(c) for c in cols])
    return g.unpivot(["symbol", "rows"], cols, "column_name", "nulls").select(
        "symbol", "column_name", F.col("nulls").cast("bigint").alias("nulls"), F.col("rows").cast("bigint"))


def seasonal_decompose(spark: SparkSession, data_dir: str, m: int = 16) -> DataFrame:
    """Additive trend / seasonal / residual split of hourly closes with an m-bar period."""
    bars, _, _ = _hourly(spark, data_dir)
    keys = ["symbol", "venue"]
    x = bars.where(F.col("close").isNotNull()).select(*keys, "bar_time", F.col("close").alias("observed"))
    w = Window.partitionBy(*keys).orderBy("bar_time")
    half = m // 2
    x = x.withColumn("_i", F.row_number().over(w) - 1).withColumn("_n", F.count(F.lit(1)).over(
        Window.partitionBy(*keys)))
    if m % 2 == 0:
        terms = ([F.lag("observed", half).over(w) * 0.5]
                 + [F.lag("observed", j).over(w) for j in range(half - 1, 0, -1)]
                 + [F.col("observed")]
                 + [F.lead("observed", j).over(w) for j in range(1, half)]
                 + [F.lead("observed", half).over(w) * 0.5])
    else:
        terms = ([F.lag("observed", j).over(w) for j in range(half, 0, -1)] + [F.col("observed")]
                 + [F.lead("observed", j).over(w) for j in range(1, half + 1)])
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    inside = (F.col("_i") >= half) & (F.col("_i") <= F.col("_n") - 1 - half)
    x = x.withColumn("trend", F.when(inside, total / F.lit(float(m)))) \
        .withColumn("_phase", F.col("_i") % m) \
        .withColumn("_detr", F.col("observed") - F.col("trend"))
    # Phase means and their centre as windows over the same rows: one pass, no join back.
    by_phase = Window.partitionBy(*keys, "_phase")
    x = x.withColumn("_pm", F.avg("_detr").over(by_phase)) \
        .withColumn("_lead_row", F.row_number().over(by_phase.orderBy("_i")) == 1)
    counted = F.col("_lead_row") & F.col("_pm").isNotNull()
    series = Window.partitionBy(*keys)
    centre = F.sum(F.when(counted, F.col("_pm"))).over(series) / F.count(F.when(counted, F.lit(1))).over(series)
    x = x.withColumn("seasonal", F.col("_pm") - centre)
    return x.select(*keys, "bar_time", "observed", "trend", "seasonal",
                    (F.col("observed") - F.col("trend") - F.col("seasonal")).alias("resid"))
