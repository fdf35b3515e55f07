"""Forecasting jobs over the clean daily series: fits, summaries, predictions,
walk-forward validation, order search, two-stage and component forecasts.

Series are the clean daily bars (latest restatement, on the equity calendar,
gaps interpolated).  Specs are canonical spec keys (see
``operators.selection``); each job names the small, fixed list of specs it
fits, so the work is series x specs x rows and spreads over series and specs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticklake.operators import calendar as cal_ops
from ticklake.operators import components
from ticklake.operators import forecast as fc
from ticklake.operators import selection as sel
from ticklake.plans.common import HISTORY_START, HORIZON_END, clean_daily, equity_calendar, table
from ticklake.plans.rates import EXOG_KINDS, rate_panel
from ticklake.plans.ledgers import PENDING_GRID, normalized, record_scores, recorded_lines
from ticklake.session import store_for_session, work_dir

H = 20
TRAIN_FRACTION = 0.8


def _key(p, d, q, trend="n", date=False, fourier=(), boxcox=False, log=False) -> str:
    return sel.spec_key_text(p, d, q, trend, trend != "n", date, list(fourier), boxcox, log)


# The spec list fitted by the fit, summary, prediction and holdout jobs: a
# drift random walk, AR and MA errors, a Fourier-seasonal model, a trend model
# with weekday terms, and Box-Cox and log variants.
FIT_SPECS = [
    _key(0, 1, 0, "c"),
    _key(1, 1, 0, "c"),
    _key(0, 1, 1, "c"),
    _key(1, 1, 1, "n", fourier=[(252, 2)]),
    _key(1, 0, 0, "ct", date=True),
    _key(0, 1, 0, "c", boxcox=True),
    _key(1, 1, 0, "c", log=True),
]
# One spec for jobs that forecast ahead.
FORECAST_SPEC = _key(1, 1, 0, "c")
REGRESSOR_SPEC = _key(1, 1, 0, "c")
# The region whose rates serve as regressors: at most three series, however many regions publish.
RATE_REGION = "AA1"
#: Share of a series' sessions that a regressor must cover to be used.
LEAST_COVER = 0.8
OHLC_FIELDS = ["open", "high", "low", "close"]


def close_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``series_id, ts, y``: each symbol's clean close, in session order."""
    return (clean_daily(spark, data_dir).where(F.col("close").isNotNull())
            .select(F.col("symbol").alias("series_id"), F.col("trade_date").alias("ts"), F.col("close").alias("y")))


def _future_rows(spark: SparkSession, data_dir: str, rows: DataFrame, h: int) -> DataFrame:
    """The next ``h`` equity sessions after each series' last row, as role 'future'."""
    last = rows.groupBy("series_id").agg(F.max("ts").alias("_last"), F.count(F.lit(1)).alias("_n"))
    cal = equity_calendar(spark, data_dir, end=HORIZON_END)
    fut = cal_ops.future_dates(last, ["series_id"], "_last", "_n", h, cal)
    return fut.select("series_id", "ts", F.lit(None).cast("double").alias("y"), F.lit("future").alias("role"))


def _whole_history(spark: SparkSession, data_dir: str) -> fc.Panel:
    return fc.Panel(fc.attach_specs(fc.with_roles(close_rows(spark, data_dir), ["series_id"], "ts", None), FIT_SPECS))


def fit_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model row per symbol and spec fitted on the whole close history."""
    return _whole_history(spark, data_dir).models.select(
        "series_id", "spec_key", "terms", "coef", "coef_se", "sigma2", "loglik", "aic", "bic", "n_obs", "boxcox_lambda",
        "status", "error")


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per model term: coefficient, standard error and z, with the model's fit statistics.

    A model without terms, and one that could not be fitted, has one row; the latter says why.
    """
    terms = F.arrays_zip(F.col("terms").alias("term"), F.col("coef").alias("coef"), F.col("coef_se").alias("std_err"))
    one = fit_arima(spark, data_dir).withColumn("_terms", F.when(F.col("status") == "ok", terms))
    return one.select("*", F.posexplode_outer("_terms").alias("term_no", "_t")).select(
        "series_id", "spec_key", "term_no", "_t.term", "_t.coef", "_t.std_err",
        F.try_divide(F.col("_t.coef"), F.col("_t.std_err")).alias("z"), "sigma2", "loglik", "aic", "bic", "n_obs", "status", "error")


def predict_in_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step fitted values with 95% bands for every history row, coefficients fixed after one fit."""
    return _whole_history(spark, data_dir).in_sample().select(
        "series_id", "spec_key", "ts", "y", "yhat", "se", "lower", "upper", "status", "error")


def _split_rows(spark: SparkSession, data_dir: str, specs: list[str]) -> DataFrame:
    return fc.attach_specs(fc.with_roles(close_rows(spark, data_dir), ["series_id"], "ts", TRAIN_FRACTION), specs)


def holdout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the first 80% of each series, forecast the rest in one go, and score it per spec."""
    return fc.scores(fc.Panel(_split_rows(spark, data_dir, FIT_SPECS)).ahead("test"))


def arima_forecast(spark: SparkSession, data_dir: str, h: int = H) -> DataFrame:
    """Refit on all history and forecast the next h sessions with 95% bands.

    A series that cannot be fitted keeps one row, with its status and error.
    """
    hist = close_rows(spark, data_dir).withColumn("role", F.lit("train"))
    rows = fc.attach_specs(hist.unionByName(_future_rows(spark, data_dir, hist, h)), [FORECAST_SPEC])
    return fc.Panel(rows).ahead("future").select(
        "series_id", "spec_key", "step", "ts", "yhat", "se", "lower", "upper", "status", "error")


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk over the test part feeding the model its own predictions."""
    return fc.Panel(_split_rows(spark, data_dir, [FORECAST_SPEC])).ahead("test").select(
        "series_id", "spec_key", "ts", "step", "y", "yhat", "lower", "upper", "status", "error")


# ------------------------------------------------------------------ ledgers

def ledger_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series each ledger scores: ``series_key, series_id, ts, y``.

    A ledger name is ``SYMBOL_'Field'_<n>Y_1D`` (or ``AllY``): the symbol's
    clean field over the lookback of n years ending at its last session,
    starting on the first session from 1 May n years earlier.
    """
    names = table(spark, data_dir, "score_ledgers").select(F.col("ledger_name").alias("series_key")).distinct()
    parsed = names.select(
        "series_key",
        F.regexp_extract("series_key", r"^([^_]+)_", 1).alias("symbol"),
        F.lower(F.regexp_extract("series_key", r"'([^']+)'", 1)).alias("field"),
        F.regexp_extract("series_key", r"_([0-9]+|All)Y_", 1).alias("_yrs"))
    clean = clean_daily(spark, data_dir)
    long = clean.select("symbol", F.col("trade_date").alias("ts"), F.explode(F.array(
        *[F.struct(F.lit(c).alias("field"), F.col(c).cast("double").alias("y"))
          for c in ["open", "high", "low", "close", "adj_close", "volume"]])).alias("_f"))
    long = long.select("symbol", "ts", "_f.field", "_f.y").where(F.col("y").isNotNull())
    rows = long.join(parsed, ["symbol", "field"])
    last = F.max("ts").over(Window.partitionBy("series_key"))
    start = F.when(F.col("_yrs") == "All", F.lit(HISTORY_START).cast("date")).otherwise(
        F.make_date(F.year(last) - F.col("_yrs").cast("int"), F.lit(5), F.lit(1)))
    return (rows.withColumn("_start", start).where(F.col("ts") >= F.col("_start"))
            .select("series_key", F.col("series_key").alias("series_id"), "ts", "y"))


def _pending(lines: DataFrame, grid: dict) -> DataFrame:
    """``series_id, spec_key`` of the grid's specs without a score and of a ledger's own specs that wait for one."""
    current = sel.current_ledger(lines)
    fresh = sel.classify_pending(lines.select("series_key"), sel.spec_grid_rows(**grid), current).where("pending")
    waiting = current.where(~F.col("scored")).select("series_key", "spec_key")
    return fresh.select("series_key", "spec_key").unionByName(waiting).distinct().withColumnRenamed("series_key", "series_id")


def _walk_forward_scores(spark: SparkSession, data_dir: str, pending: DataFrame) -> DataFrame:
    series = fc.with_roles(ledger_series(spark, data_dir).drop("series_key"), ["series_id"], "ts", TRAIN_FRACTION)
    return fc.scores(fc.Panel(series, pending).walk_forward())


def walk_forward_pending_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward scores (or failures) of every pending spec of every ledger, one row per pair."""
    return _walk_forward_scores(spark, data_dir, _pending(normalized(spark, data_dir), PENDING_GRID))


def walk_forward_grid_search(spark: SparkSession, data_dir: str, k: int = 10, root: str | None = None,
                             grid: dict | None = None, batches: int = 1) -> DataFrame:
    """Score pending specs by walk-forward validation, record them in the ledger and keep the k best.

    The ledger is the landed lines with all scores recorded under ``root`` (a
    fresh work folder if not given).  Specs are scored in ``batches``,
    each recorded when it is done, so a stopped search goes on where it was and
    a second one fits nothing.  A spec that cannot be fitted is recorded
    without scores.  ``grid`` holds the ranges of ``selection.spec_grid_rows``.
    The result is each ledger's k lowest-RMSE specs, marking those of this run.
    """
    path = f"{root or work_dir(spark, 'score-ledger')}/scores"
    before = sel.current_ledger(recorded_lines(spark, data_dir, path)).where("scored").select(
        "series_key", "spec_key", F.lit(False).alias("new"))
    before = store_for_session(before, "scored-before")
    for batch in range(batches):
        lines = recorded_lines(spark, data_dir, path)
        pending = _pending(lines, grid or PENDING_GRID).where(F.pmod(F.xxhash64("series_id", "spec_key"), F.lit(batches)) == batch)
        pending = store_for_session(pending, "pending-specs")
        if not pending.isEmpty():
            record_scores(_walk_forward_scores(spark, data_dir, pending), lines, path)
    current = sel.current_ledger(recorded_lines(spark, data_dir, path))
    return (sel.top_models(current, k).join(current.select("series_key", "spec_key", "rmse_pc", "smape"), ["series_key", "spec_key"])
            .join(before, ["series_key", "spec_key"], "left")
            .select("series_key", "rank", "spec_key", "rmse", "rmse_pc", "smape", "aic", F.coalesce("new", F.lit(True)).alias("new")))


# ------------------------------------------------------------------ multi-series forecasts

def _regressor_values(spark: SparkSession, data_dir: str, h: int, region: str) -> DataFrame:
    """History and h-step forecasts of every regressor series: ``reg_id, ts, value, forecast``.

    Regressors are each symbol's volume and one region's overnight, target and
    five-year Treasury rate series, the rates placed on equity sessions.
    """
    clean = clean_daily(spark, data_dir)
    vol = clean.where(F.col("volume").isNotNull()).select(
        F.concat(F.lit("volume|"), "symbol").alias("series_id"), F.col("trade_date").alias("ts"),
        F.col("volume").cast("double").alias("y"))
    sessions = F.broadcast(cal_ops.sessions(equity_calendar(spark, data_dir)).select(F.col("date").alias("ts")))
    rates = (rate_panel(spark, data_dir).where(F.col("value").isNotNull())
             .where(F.col("series_code").isin(*[f"{kind}_{region}" for kind in EXOG_KINDS]))
             .select(F.col("series_code").alias("series_id"), F.col("obs_date").alias("ts"), F.col("value").alias("y"))
             .join(sessions, "ts"))
    hist = vol.unionByName(rates).withColumn("role", F.lit("train"))
    rows = fc.attach_specs(hist.unionByName(_future_rows(spark, data_dir, hist, h)), [REGRESSOR_SPEC])
    pred = fc.Panel(rows).ahead("future").where(F.col("status") == "ok")
    return (hist.select(F.col("series_id").alias("reg_id"), "ts", F.col("y").alias("value"),
                        F.lit(False).alias("forecast"))
            .unionByName(pred.select(F.col("series_id").alias("reg_id"), "ts", F.col("yhat").alias("value"),
                                     F.lit(True).alias("forecast"))))


def two_stage_forecast(spark: SparkSession, data_dir: str, h: int = H, root: str | None = None,
                       region: str = RATE_REGION) -> DataFrame:
    """Forecast regressors, add option-expiry flags, then forecast each close with them.

    Stage one forecasts every regressor series h sessions ahead.  Stage two
    explains each close by the regressors and the Monday/Wednesday/Friday
    expiry flag, and forecasts with the stage-one forecasts and the known
    future flags.  The bands ignore the regressors' own forecast error.

    All closes count.  A regressor that covers less than ``LEAST_COVER`` of a
    series' sessions is left out for that series, and named in ``left_out``;
    of the others, missing days take the value before (at the start, the
    first one).  Stage one's output is stored under ``root`` (a fresh work
    folder if not given), and stage two reads it back.
    """
    path = f"{root or work_dir(spark, 'two-stage')}/regressors"
    _regressor_values(spark, data_dir, h, region).write.mode("overwrite").parquet(path)
    regressors = spark.read.parquet(path)
    target = close_rows(spark, data_dir).withColumn("role", F.lit("train"))
    target = store_for_session(target.unionByName(_future_rows(spark, data_dir, target, h)), "two-stage-target")
    filled, cover = covering_regressors(target, regressors)
    flags = cal_ops.option_expiry_flags(equity_calendar(spark, data_dir, end=HORIZON_END), HISTORY_START,
                                        HORIZON_END).select(F.col("date").alias("ts"), "flag")
    x = F.concat(F.coalesce("values", F.array().cast("array<double>")), F.array(F.coalesce("flag", F.lit(0)).cast("double")))
    rows = target.join(filled, ["series_id", "ts"], "left").join(F.broadcast(flags), "ts", "left")
    found = fc.Panel(fc.attach_specs(rows.select("series_id", "ts", "y", "role", x.alias("x")), [FORECAST_SPEC])).ahead("future")
    return (found.join(cover, "series_id", "left")
            .select("series_id", "step", "ts", "yhat", "lower", "upper",
                    F.concat(F.coalesce("used", F.array().cast("array<string>")), F.array(F.lit("option_expiry"))).alias("regressors"),
                    F.coalesce("left_out", F.array().cast("array<string>")).alias("left_out"), "status", "error"))


def covering_regressors(target: DataFrame, regressors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Regressor ``values`` for every row of ``target``, and which were ``used`` or ``left_out`` by series.

    A regressor named ``kind|series`` belongs to that series alone, others to all.
    """
    count = target.groupBy("series_id").agg(F.count("*").alias("n"))
    own = F.col("reg_id").contains("|")
    known = regressors.select("reg_id", "ts", "value")
    of_series = known.where(own).withColumn("series_id", F.substring_index("reg_id", "|", -1))
    met = target.select("series_id", "ts").join(of_series, ["series_id", "ts"]).unionByName(
        target.select("series_id", "ts").join(known.where(~own), "ts"), allowMissingColumns=True)
    met = store_for_session(met, "met-regressors")
    cover = met.groupBy("series_id", "reg_id").agg(F.count("*").alias("covered")).join(count, "series_id").withColumn(
        "enough", F.col("covered") >= LEAST_COVER * F.col("n"))
    chosen = cover.where("enough").select("series_id", "reg_id")
    by_time = Window.partitionBy("series_id", "reg_id").orderBy("ts")
    before = F.last("value", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    first = F.first("value", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    filled = (target.select("series_id", "ts").join(chosen, "series_id").join(met, ["series_id", "reg_id", "ts"], "left")
              .withColumn("value", F.coalesce(before, first)).groupBy("series_id", "ts")
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("reg_id", "value"))), lambda r: r["value"]).alias("values")))
    names = lambda kept: F.array_sort(F.collect_list(F.when(F.col("enough") == kept, F.col("reg_id"))))
    return filled, cover.groupBy("series_id").agg(names(True).alias("used"), names(False).alias("left_out"))


def forecast_ohlc(spark: SparkSession, data_dir: str, h: int = H) -> DataFrame:
    """One spec applied to open, high, low and close; the forecasts assembled into future bars.

    A symbol without any forecast has one row; ``error`` says which fields could not be fitted.
    """
    clean = clean_daily(spark, data_dir)
    long = clean.select("symbol", F.col("trade_date").alias("ts"), F.explode(F.array(
        *[F.struct(F.lit(c).alias("field"), F.col(c).alias("y")) for c in OHLC_FIELDS])).alias("_f"))
    hist = (long.select(F.concat_ws("|", "symbol", "_f.field").alias("series_id"), "ts", "_f.y")
            .where(F.col("y").isNotNull()).withColumn("role", F.lit("train")))
    rows = fc.attach_specs(hist.unionByName(_future_rows(spark, data_dir, hist, h)), [FORECAST_SPEC])
    p = (fc.Panel(rows).ahead("future").withColumn("symbol", F.substring_index("series_id", "|", 1))
         .withColumn("field", F.substring_index("series_id", "|", -1)))
    ok = F.col("status") == "ok"
    failed = p.where(~ok).groupBy("symbol").agg(F.array_join(F.array_sort(F.collect_list(F.concat_ws(": ", "field", "error"))), "; ").alias("error"))
    bars = p.where(ok).groupBy("symbol", "step", "ts").agg(
        *[F.max(F.when(F.col("field") == c, F.col("yhat"))).alias(c) for c in OHLC_FIELDS],
        F.max(F.when(F.col("field") == "close", F.col("lower"))).alias("close_lower"),
        F.max(F.when(F.col("field") == "close", F.col("upper"))).alias("close_upper"))
    return bars.join(failed, "symbol", "full").select(
        "symbol", F.col("step").cast("int").alias("step"), "ts", *OHLC_FIELDS, "close_lower", "close_upper",
        F.when(F.col("error").isNull(), "ok").when(F.col("step").isNull(), "failed").otherwise("partial").alias("status"),
        F.coalesce("error", F.lit("")).alias("error"))


def _component_rows(spark: SparkSession, data_dir: str, h: int) -> DataFrame:
    history = close_rows(spark, data_dir).withColumn("role", F.lit("history"))
    return store_for_session(history.unionByName(_future_rows(spark, data_dir, history, h)), "component-rows")


def additive_forecast(spark: SparkSession, data_dir: str, h: int = H) -> DataFrame:
    """Piecewise-linear trend plus weekly and yearly terms; fitted and future rows with components and bands."""
    return components.additive(_component_rows(spark, data_dir, h))


def multiseasonal_forecast(spark: SparkSession, data_dir: str, h: int = H) -> DataFrame:
    """Weekly, monthly and yearly non-integer periods around a smoothed trend; h future sessions with 95% bands."""
    return components.multiseasonal(_component_rows(spark, data_dir, h))
