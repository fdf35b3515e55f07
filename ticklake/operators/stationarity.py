"""Unit-root and seasonal-root tests for a panel of series, from running sums and lagged products.

- KPSS, level form (Kwiatkowski, Phillips, Schmidt and Shin, 1992): Bartlett weights up to lag 4 * (n/100)^0.25.
- Augmented Dickey-Fuller with constant and trend: (n - 1)^(1/3) lagged differences (Fuller, 1976).
- OCSB (Osborn, Chui, Smith and Birchenhall, 1988): t-ratio of the seasonal term, up to three lags by AIC.
- Canova-Hansen (1995): stability of seasonal dummies under a long-run covariance.

Each test gives one row per key; ``flat`` marks series whose values all but
agree, which need no difference.  Callers pass stored rows, as a test reads
them more than once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticklake.functions.linear import least_squares
from ticklake.operators.forecast import dot, products

#: 5% level of the KPSS statistic.
KPSS_LEVEL = 0.463
#: 5% levels of the Dickey-Fuller statistic with constant and trend, by number of values.
ADF_LEVELS = [(25, -3.60), (50, -3.50), (100, -3.45), (250, -3.43), (500, -3.42), (100_000, -3.41)]
#: Values that lie within this width do not vary.
FLAT = 1e-9


def each_difference(rows: DataFrame, keys: list[str], ts: str, value: str, most: int, step: int = 1) -> DataFrame:
    """Every series differenced 0 to ``most`` times at distance ``step``: ``(*keys, diffs, ts, value)``."""
    by_time = Window.partitionBy(*keys).orderBy("ts")
    rows = rows.select(*keys, F.col(ts).alias("ts"), F.col(value).cast("double").alias("d0"))
    for k in range(most):
        rows = rows.withColumn(f"d{k + 1}", F.col(f"d{k}") - F.lag(f"d{k}", step).over(by_time))
    levels = F.array(*[F.struct(F.lit(k).alias("diffs"), F.col(f"d{k}").alias("value")) for k in range(most + 1)])
    return rows.select(*keys, "ts", F.inline(levels)).where("value IS NOT NULL")


def _longest(rows: DataFrame, keys: list[str]) -> int:
    return rows.groupBy(*keys).count().agg(F.max("count")).first()[0] or 1


def _bartlett(n: Column, lags: Column) -> Column:
    """Weights of lags 1, 2, ... up to ``lags``."""
    return F.when(lags > 0, F.transform(F.sequence(F.lit(1), lags), lambda j: 1 - j / (lags + 1))).otherwise(F.array().cast("array<double>"))


def _weighted_past(value: str, weights: Column, by_time, most: int) -> Column:
    past = F.reverse(F.collect_list(value).over(by_time.rowsBetween(-most, -1)))
    shared = F.least(F.size(past), F.size(weights))
    return dot(F.slice(past, F.lit(1), shared), F.slice(weights, F.lit(1), shared))


def kpss(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, n, flat, stat)``; ``stat`` is null for flat series and for fewer than three values."""
    whole = Window.partitionBy(*keys)
    by_time = whole.orderBy("ts")
    most = max(1, int(4 * (_longest(rows, keys) / 100) ** 0.25))
    rows = rows.withColumns({"n": F.count("*").over(whole), "e": F.col("value") - F.avg("value").over(whole)})
    lags = F.floor(4 * F.pow(F.col("n") / 100, F.lit(0.25))).cast("int")
    rows = rows.withColumns({"s": F.sum("e").over(by_time.rowsBetween(Window.unboundedPreceding, 0)), "weights": _bartlett(F.col("n"), lags)})
    rows = rows.withColumn("past", _weighted_past("e", F.col("weights"), by_time, most))
    found = rows.groupBy(*keys).agg(F.count("*").alias("n"), (F.max("value") - F.min("value") <= FLAT).alias("flat"),
                                    F.sum(F.col("s") * F.col("s")).alias("_s"),
                                    F.sum(F.col("e") * (F.col("e") + 2 * F.col("past"))).alias("_v"))
    usable = (F.col("n") >= 3) & ~F.col("flat") & (F.col("_v") > 0)
    return found.select(*keys, "n", "flat", F.when(usable, F.try_divide("_s", F.col("n") * F.col("_v"))).alias("stat"))


def adf_with_trend(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, n, flat, stat)``: t-ratio of the lagged level, null if there are too few values."""
    whole = Window.partitionBy(*keys)
    by_time = whole.orderBy("ts")
    most = int(_longest(rows, keys) ** (1 / 3)) + 1
    rows = rows.withColumns({"n": F.count("*").over(whole), "t": F.row_number().over(by_time).cast("double"),
                             "before": F.lag("value").over(by_time)}).withColumn("move", F.col("value") - F.col("before"))
    lags = F.floor(F.pow(F.col("n") - 1.0, F.lit(1 / 3))).cast("int")
    past = F.reverse(F.collect_list("move").over(by_time.rowsBetween(-most, -1)))
    rows = rows.withColumns({"lags": lags, "past": past})
    v = F.concat(F.array("move", F.lit(1.0), "t", "before"), F.slice("past", F.lit(1), F.col("lags")))
    rows = rows.withColumn("v", F.when(F.col("move").isNotNull() & (F.size("past") >= F.col("lags")), v))
    found = rows.groupBy(*keys).agg(F.count("*").alias("n"), (F.max("value") - F.min("value") <= FLAT).alias("flat"),
                                    F.count("v").alias("rows"), F.max("lags").alias("lags"), products(F.col("v"), most + 4).alias("sums"))
    return _t_ratio(found, 2, F.col("rows") >= F.col("lags") + 4).select(*keys, "n", "flat", "stat")


def _t_ratio(found: DataFrame, at: int, enough: Column) -> DataFrame:
    """Fit ``sums`` over ``rows`` rows and add ``stat``, the t-ratio of one coefficient, and ``aic``."""
    freedom = F.col("rows") - F.col("fit.rank")
    spread = F.sqrt(F.try_divide(F.col("fit.unit_variance")[at] * F.col("fit.sse"), freedom))
    return found.withColumn("fit", least_squares("sums")).withColumns({
        "stat": F.when(enough & ~F.col("flat") & (freedom > 0), F.try_divide(F.col("fit.coef")[at], spread)),
        "aic": F.col("rows") * F.log(F.greatest(F.try_divide("fit.sse", "rows"), F.lit(1e-300))) + 2 * F.col("fit.rank")})


def adf_level(n: Column) -> Column:
    """The 5% level for ``n`` values, between the listed numbers by a line."""
    level = F.lit(ADF_LEVELS[-1][1])
    for (a, low), (b, high) in reversed(list(zip(ADF_LEVELS, ADF_LEVELS[1:]))):
        level = F.when(n <= b, low + (high - low) * (F.greatest(n, F.lit(a)) - a) / (b - a)).otherwise(level)
    return level


def ocsb(rows: DataFrame, keys: list[str], m: int, most_lags: int = 3) -> DataFrame:
    """``(*keys, n, flat, stat)`` of the seasonal term for period ``m``, null if there are too few values."""
    by_time = Window.partitionBy(*keys).orderBy("ts")
    rows = (rows.withColumn("season", F.col("value") - F.lag("value", m).over(by_time))
            .withColumns({"both": F.col("season") - F.lag("season").over(by_time), "last_season": F.lag("season").over(by_time),
                          "move": F.lag("value", m - 1).over(by_time) - F.lag("value", m).over(by_time)}))
    rows = rows.withColumn("v", F.array("both", F.lit(1.0), "last_season", "move", *[F.lag("both", k + 1).over(by_time) for k in range(most_lags)]))
    rows = rows.withColumn("v", F.when(~F.exists("v", lambda x: x.isNull()), F.col("v")))
    sums = [products(F.slice("v", 1, 4 + k), 4 + most_lags) for k in range(most_lags + 1)]
    found = rows.groupBy(*keys).agg(F.count("*").alias("n"), (F.max("value") - F.min("value") <= FLAT).alias("flat"),
                                    F.count("v").alias("rows"), F.array(*sums).alias("all"))
    fits = _t_ratio(found.withColumn("sums", F.explode("all")), 1, F.col("rows") >= most_lags + 6)
    return fits.groupBy(*keys).agg(F.first("n").alias("n"), F.first("flat").alias("flat"), F.min_by("stat", "aic").alias("stat"))


def ocsb_level(m: int) -> float:
    """The 5% level for period ``m``, by its smooth approximation."""
    x = math.log(m) - 0.7656451
    return -0.2937411 * math.exp(-0.2850853 * x - 0.05983644 * x * x) - 1.652202


def _stability(partial: pd.Series, own: pd.Series, lagged: pd.Series, n: pd.Series) -> pd.Series:
    """Canova-Hansen statistics from sums of products of partial sums, scores, and scores with their weighted past."""
    def one(partial, own, lagged, n) -> float:
        width = int(np.sqrt(len(own)))
        lagged = np.reshape(lagged, (width, width))
        covariance = (np.reshape(own, (width, width)) + lagged + lagged.T) / n
        return float(np.sum(np.linalg.pinv(covariance) * np.reshape(partial, (width, width))) / n**2)

    return pd.Series(list(map(one, partial, own, lagged, n)), dtype=float)


def canova_hansen(rows: DataFrame, keys: list[str], m: int) -> DataFrame:
    """``(*keys, n, flat, stat)`` for period ``m``, null if there are too few values."""
    whole = Window.partitionBy(*keys)
    by_time = whole.orderBy("ts")
    waves = [(wave, j) for j in range(1, m // 2 + 1) for wave in ((F.cos, F.sin) if 2 * j != m else (F.cos,))]
    t = F.row_number().over(by_time)
    rows = rows.withColumns({"n": F.count("*").over(whole), "before": F.lag("value").over(by_time),
                             **{f"r{i}": wave(2 * math.pi * j / m * t) for i, (wave, j) in enumerate(waves)}})
    names = [f"r{i}" for i in range(len(waves))]
    rows = rows.withColumn("v", F.when(F.col("before").isNotNull(), F.array("value", F.lit(1.0), "before", *names)))
    fit = rows.groupBy(*keys).agg(products(F.col("v"), len(waves) + 3).alias("sums")).select(*keys, least_squares("sums").alias("fit"))
    rows = rows.where("v IS NOT NULL").join(fit, keys).withColumn("e", F.col("value") - dot(F.slice("v", 2, len(waves) + 2), F.col("fit.coef")))
    most = max(1, round(m * (_longest(rows, keys) / 100) ** 0.25))
    lags = F.round(m * F.pow((F.col("n") - 1) / 100, F.lit(0.25))).cast("int")
    rows = rows.withColumns({"weights": _bartlett(F.col("n"), lags), **{f"f{i}": F.col("e") * F.col(r) for i, r in enumerate(names)}})
    rows = rows.withColumns({f"s{i}": F.sum(f"f{i}").over(by_time.rowsBetween(Window.unboundedPreceding, 0)) for i in range(len(waves))}
                            | {f"p{i}": _weighted_past(f"f{i}", F.col("weights"), by_time, most) for i in range(len(waves))})
    pairs = lambda a, b: F.array(*[F.sum(F.col(f"{a}{i}") * F.col(f"{b}{j}")) for i in range(len(waves)) for j in range(len(waves))])
    found = rows.groupBy(*keys).agg((F.count("*") + 1).alias("n"), (F.max("value") - F.min("value") <= FLAT).alias("flat"),
                                    pairs("s", "s").alias("partial"), pairs("f", "f").alias("own"), pairs("f", "p").alias("lagged"))
    stat = F.pandas_udf(_stability, "double")("partial", "own", "lagged", F.col("n") - 1)
    return found.select(*keys, "n", "flat", F.when((F.col("n") >= 2 * m + 5) & ~F.col("flat"), stat).alias("stat"))


def canova_hansen_level(m: int) -> float:
    """The 5% level for period ``m``."""
    return 0.269 * m**0.928


def needed(tests: DataFrame, keys: list[str], unsettled: Column, most: int) -> DataFrame:
    """The fewest differences after which a test no longer asks for one, at most ``most``: ``(*keys, needed)``."""
    settled = F.col("stat").isNull() | ~unsettled
    return tests.groupBy(*keys).agg(F.coalesce(F.min(F.when(settled, F.col("diffs"))), F.lit(most)).alias("needed"))
