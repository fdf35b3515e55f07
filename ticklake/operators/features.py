"""Calendar and seasonal features and target transforms, as column expressions and aggregates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from ticklake.functions.linear import boxcox_sums


def date_features(df: DataFrame, date_col: str) -> DataFrame:
    """Seven weekday indicators (``dow_0`` is Monday) and the day of the month."""
    wd = F.weekday(date_col)
    return df.withColumns({f"dow_{i}": (wd == i).cast("int") for i in range(7)}) \
        .withColumn("day_of_month", F.dayofmonth(date_col).cast("int"))


def fourier_terms(df: DataFrame, t_col: str, terms: list[tuple[float, int]]) -> DataFrame:
    """``sin_m_j`` and ``cos_m_j`` of 2*pi*j*t/m for each period m and j = 1..k."""
    cols = {}
    for m, k in terms:
        tag = f"{m:g}".replace(".", "_")
        for j in range(1, int(k) + 1):
            arg = F.lit(2.0 * math.pi * j) * F.col(t_col) / F.lit(float(m))
            cols[f"sin_{tag}_{j}"] = F.sin(arg)
            cols[f"cos_{tag}_{j}"] = F.cos(arg)
    return df.withColumns(cols)


def boxcox_value(y, lam):
    """(y^lambda - 1)/lambda, or ln y at lambda = 0."""
    return F.when(lam == 0, F.log(y)).otherwise((F.pow(y, lam) - F.lit(1.0)) / lam)


def boxcox_lambda(df: DataFrame, keys: list[str], value: str, lo: int = -200, hi: int = 200,
                  scale: float = 100.0) -> DataFrame:
    """The Box-Cox lambda of each series, ``(*keys, lambda)``, by maximum profile likelihood on a grid.

    The grid is lambda = i/scale for i in [lo, hi]; the log-likelihood is
    ``-n/2 * ln(var_pop(y_lambda)) + (lambda - 1) * sum(ln y)``; ties go to the
    smaller lambda.  Values must be positive.

    With u = ln(y / least y), the variance at lambda is least^(2 lambda) times
    that of (exp(lambda u) - 1) / lambda, whose sums over all lambdas are taken
    inside each map task, batch by batch; only those sums are shuffled.
    """
    log = F.log(F.col(value).cast("double"))
    totals = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.count(log).alias("_valid"), F.sum(log).alias("_sl"), F.min(log).alias("_least"))
    above = df.select(*keys, log.alias("_log")).join(F.broadcast(totals.select(*keys, "_least")), keys).select(*keys, (F.col("_log") - F.col("_least")).alias("_u"))
    schema = StructType([*above.schema[: len(keys)], *StructType.fromDDL("_sums array<double>, _squares array<double>")])
    sums = above.where("_u IS NOT NULL").mapInArrow(lambda batches: boxcox_sums(batches, lo, hi, scale), schema)
    each = sums.select(*keys, F.posexplode(F.arrays_zip("_sums", "_squares")).alias("_at", "_s")).groupBy(*keys, "_at").agg(
        F.sum("_s._sums").alias("_s1"), F.sum("_s._squares").alias("_s2"))
    variance = F.col("_s2") / F.col("_valid") - F.pow(F.col("_s1") / F.col("_valid"), F.lit(2.0))
    ll = (each.join(totals, keys).withColumns({"_i": F.col("_at") + F.lit(lo), "_lam": (F.col("_at") + F.lit(lo)) / F.lit(scale)})
          .withColumn("_ll", -F.col("_n") / 2.0 * (F.log(variance) + 2.0 * F.col("_lam") * F.col("_least")) + (F.col("_lam") - 1.0) * F.col("_sl")))
    w = Window.partitionBy(*keys).orderBy(F.col("_ll").desc_nulls_last(), F.col("_i").asc())
    return ll.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(*keys, F.col("_lam").alias("lambda"))


def boxcox_fit(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``df`` with each series' ``lambda`` (see ``boxcox_lambda``) and its ``transformed`` values."""
    return (df.join(boxcox_lambda(df, keys, value), keys)
            .withColumn("transformed", boxcox_value(F.col(value).cast("double"), F.col("lambda"))))


def inverse_boxcox(x, lam):
    """The value whose Box-Cox transform is ``x``; 0 where no positive value has it."""
    return F.when(lam == 0, F.exp(x)).otherwise(F.pow(F.greatest(x * lam + F.lit(1.0), F.lit(0.0)), F.lit(1.0) / lam))
