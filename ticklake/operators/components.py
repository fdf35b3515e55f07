"""Forecasts from components: a bending trend with seasonal waves, or seasonal waves around a smoothed level.

Both regress a series on columns known for every date, by one sum of
cross-products per series.  Rows have ``series_id, ts, y`` and ``role``
(``history`` or ``future``); results keep every series, with a status.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticklake.functions.linear import least_squares
from ticklake.functions.smoothing import combine, smoothed, stretch
from ticklake.operators.forecast import Z95, dot, products
from ticklake.session import ship_package, store_for_session

#: Fewest values that a series needs, and rows of a series that are smoothed in one go.
LEAST_VALUES, STRETCH = 30, 512


def _waves(periods: tuple[float, ...], order: int) -> list[Column]:
    """Sines and cosines of row numbers; a period that a series does not hold twice stays out."""
    return [F.when(F.col("n") >= 2 * m, wave(2 * math.pi * j / m * F.col("t"))).otherwise(0.0)
            for m in periods for j in range(1, order + 1) for wave in (F.sin, F.cos)]


def _regressed(rows: DataFrame, columns: list[Column]) -> DataFrame:
    """Add ``x`` and the ``coef`` of each series' regression on it; ``n`` counts its values and ``t`` its rows from 1."""
    rows = rows.withColumns({"x": F.array(*[c.cast("double") for c in columns])})
    fit = (rows.where("role = 'history'").groupBy("series_id").agg(
        products(F.concat(F.array("y"), "x"), len(columns) + 1).alias("sums"), F.count("*").alias("values"))
        .withColumn("fit", least_squares("sums")))
    freedom = F.col("values") - F.col("fit.rank")
    return rows.join(fit.select("series_id", "fit.coef", F.when(freedom > 0, F.sqrt(F.col("fit.sse") / freedom)).alias("sd")), "series_id")


def _numbered(rows: DataFrame) -> DataFrame:
    whole = Window.partitionBy("series_id")
    return rows.withColumns({"t": F.row_number().over(whole.orderBy("ts")).cast("double"),
                             "n": F.count("y").over(whole)})


def _with_status(found: DataFrame, rows: DataFrame) -> DataFrame:
    """Mark fitted rows, and give each series with too few values one row that says so."""
    few = rows.groupBy("series_id").agg(F.count("y").alias("n")).where(F.col("n") < LEAST_VALUES)
    why = F.format_string(f"%d values, {LEAST_VALUES} needed", "n")
    return found.withColumns({"status": F.lit("ok"), "error": F.lit("")}).unionByName(
        few.select("series_id", F.lit("failed").alias("status"), why.alias("error")), allowMissingColumns=True)


def additive(rows: DataFrame, periods: tuple[float, ...] = (5.0, 252.0), order: int = 2, bends: int = 6) -> DataFrame:
    """Trend, seasonal part, their sum and 95% bands of every row, known and future.

    The trend is a line that may bend at points spread evenly over the first
    four fifths of the history.
    """
    enough = _numbered(rows).where(F.col("n") >= LEAST_VALUES)
    at = F.col("t") / F.col("n")
    trend = [F.lit(1.0), at, *[F.greatest(at - 0.8 * (k + 1) / (bends + 1), F.lit(0.0)) for k in range(bends)]]
    fitted = _regressed(enough, trend + _waves(periods, order))
    part = lambda start, size: dot(F.slice("x", start, size), F.slice("coef", start, size))
    fitted = fitted.withColumns({"trend": part(1, len(trend)), "seasonal": part(len(trend) + 1, 2 * order * len(periods))})
    yhat = F.col("trend") + F.col("seasonal")
    return _with_status(fitted.select("series_id", "ts", "role", "y", "trend", "seasonal", yhat.alias("yhat"),
                                      (yhat - Z95 * F.col("sd")).alias("lower"), (yhat + Z95 * F.col("sd")).alias("upper")), rows)


def _stretches(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("t")
    moves, forms = stretch(rows["rest"].to_numpy())
    return pd.DataFrame({"series_id": [rows["series_id"].iloc[0]], "part": [rows["part"].iloc[0]],
                         "moves": [moves.ravel()], "forms": [forms.ravel()]})


def _combined(parts: pd.Series, level: pd.Series, slope: pd.Series) -> pd.DataFrame:
    def one(series, first_level: float, first_slope: float) -> tuple:
        pairs = [(np.array(p["moves"]).reshape(-1, 3, 3), np.array(p["forms"]).reshape(-1, 3, 3)) for p in series]
        whole = pairs[0]
        for pair in pairs[1:]:
            whole = combine(whole, pair)
        return smoothed(whole, first_level, first_slope)

    return pd.DataFrame(list(map(one, parts, level, slope)), columns=["level", "slope", "sse", "alpha", "beta"])


def smooth(rows: DataFrame) -> DataFrame:
    """Last level and slope of each series' ``rest`` by the weights with the least error, ``(series_id, level, slope, ...)``.

    The state starts from the first two values; ``rows`` also has ``t``, from 1.  A
    series is smoothed in stretches, which different tasks can take.
    """
    ship_package(rows.sparkSession)
    first = rows.groupBy("series_id").agg(*[F.max(F.when(F.col("t") == k, F.col("rest"))).alias(f"r{k}") for k in (1, 2)])
    parts = (rows.where("t > 1").select("series_id", "t", "rest", F.floor(F.col("t") / STRETCH).alias("part"))
             .groupBy("series_id", "part").applyInPandas(
                 _stretches, "series_id string, part long, moves array<double>, forms array<double>"))
    whole = parts.groupBy("series_id").agg(F.array_sort(F.collect_list(F.struct("part", "moves", "forms"))).alias("parts"))
    state = F.pandas_udf(_combined, "level double, slope double, sse double, alpha double, beta double")(
        "parts", "r1", F.col("r2") - F.col("r1"))
    return whole.join(first, "series_id").withColumn("end", state).select("series_id", "end.*")


def multiseasonal(rows: DataFrame, periods: tuple[float, ...] = (5.0, 21.75, 252.75), order: int = 2) -> DataFrame:
    """Future rows: seasonal waves of any period plus a smoothed level and slope, with 95% bands that widen."""
    enough = _numbered(rows).where(F.col("n") >= LEAST_VALUES)
    waves = _waves(periods, order)
    fitted = _regressed(enough, [F.lit(1.0), F.col("t") / F.col("n"), *waves])
    seasonal = dot(F.slice("x", 3, len(waves)), F.slice("coef", 3, len(waves)))
    fitted = store_for_session(fitted.select("series_id", "ts", "role", "y", "t", "n", seasonal.alias("seasonal")), "seasonal")
    state = smooth(fitted.where("role = 'history'").withColumn("rest", F.col("y") - F.col("seasonal")))
    step, a, b = F.col("t") - F.col("n"), F.col("alpha"), F.col("beta")
    # The error of step h adds up alpha * (1 + j * beta) for j below h.
    m = step - 1
    grown = 1 + a * a * (m + b * m * (m + 1) + b * b * m * (m + 1) * (2 * m + 1) / 6)
    ahead = fitted.where("role = 'future'").join(state, "series_id").withColumns({
        "yhat": F.col("level") + step * F.col("slope") + F.col("seasonal"), "sd": F.sqrt(F.col("sse") / (F.col("n") - 1) * grown)})
    return _with_status(ahead.select("series_id", "ts", "role", "yhat", (F.col("yhat") - Z95 * F.col("sd")).alias("lower"),
                                     (F.col("yhat") + Z95 * F.col("sd")).alias("upper")), rows)
