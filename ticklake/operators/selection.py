"""Model specs and score ledgers as tables.

A spec is identified by ``spec_key``: ``'p,d,q|trend|intercept|date_features|
m:k;m:k|boxcox|log'`` with booleans as true/false and Fourier periods and
orders as integers, so the same model written differently gets the same key.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

NUM = r"-?[0-9]+(\.[0-9]+)?"


def _bool(c: str) -> Column:
    v = F.lower(F.trim(F.col(c)))
    return F.when(v == "true", True).when(v == "false", False)


def _num(c: str) -> Column:
    return F.expr(f"try_cast(nullif(trim({c}), '') AS DOUBLE)")


def _num_list(c: str) -> Column:
    return F.transform(F.regexp_extract_all(F.coalesce(F.col(c), F.lit("")), F.lit(NUM), 0),
                       lambda s: F.round(s.cast("double")).cast("int"))


def spec_key(p, d, q, trend, intercept, date_features, fourier_terms, boxcox, log) -> Column:
    """The canonical text identity of a spec."""
    def b(x):
        return F.when(x, F.lit("true")).otherwise(F.lit("false"))
    terms = F.array_join(F.transform(fourier_terms, lambda t: F.concat_ws(":", t["m"].cast("string"),
                                                                          t["k"].cast("string"))), ";")
    return F.concat_ws("|", F.concat_ws(",", p.cast("string"), d.cast("string"), q.cast("string")),
                       trend, b(intercept), b(date_features), terms, b(boxcox), b(log))


def normalize_ledger_lines(lines: DataFrame) -> DataFrame:
    """Typed spec and score rows from raw ledger lines, one row per line."""
    order = F.regexp_extract_all(F.col("arima_order"), F.lit(r"-?[0-9]+"), 0)
    ms, ks = _num_list("fourier_m"), _num_list("fourier_k")
    zipped = F.filter(F.arrays_zip(ms.alias("m"), ks.alias("k")), lambda t: t["m"].isNotNull() & t["k"].isNotNull())
    out = lines.select(
        F.col("ledger_name").alias("series_key"), "line_no",
        order[0].cast("int").alias("p"), order[1].cast("int").alias("d"), order[2].cast("int").alias("q"),
        F.trim("trend").alias("trend"), _bool("intercept").alias("intercept"),
        _bool("date_feat").alias("date_features"), _bool("fourier").alias("fourier"),
        zipped.alias("_terms"), _bool("boxcox").alias("boxcox"), _bool("log_transform").alias("log"),
        _bool("scored").alias("scored"),
        _num("aic").alias("aic"), _num("rmse").alias("rmse"), _num("rmse_pc").alias("rmse_pc"),
        _num("smape").alias("smape"), _num("cv_time").alias("cv_time"))
    empty = F.array().cast("array<struct<m:int,k:int>>")
    out = out.withColumn("fourier_terms", F.when(F.coalesce("fourier", F.lit(False)), F.col("_terms")
                                                 .cast("array<struct<m:int,k:int>>")).otherwise(empty)).drop("_terms")
    out = out.withColumn("mod_order", (F.col("p") + F.col("d") + F.col("q")).cast("int"))
    out = out.withColumn("spec_key", spec_key(F.col("p"), F.col("d"), F.col("q"), F.col("trend"),
                                              F.col("intercept"), F.col("date_features"), F.col("fourier_terms"),
                                              F.col("boxcox"), F.col("log")))
    return out.select("series_key", "line_no", "spec_key", "p", "d", "q", "mod_order", "trend", "intercept",
                      "date_features", "fourier", "fourier_terms", "boxcox", "log", "scored", "aic", "rmse",
                      "rmse_pc", "smape", "cv_time")


def current_ledger(norm: DataFrame) -> DataFrame:
    """One row per (series, spec): the first scored line if any, else the first line.

    Lines are writes in line order; a score is never overwritten and an
    unscored spec is filled in by a later scored line.  Applying the same
    lines again gives the same result, since the rule only looks at the set
    of (series, line) rows.
    """
    lines = norm.dropDuplicates(["series_key", "line_no"])
    rank = F.struct(F.when(F.coalesce("scored", F.lit(False)), 0).otherwise(1).alias("_r"), F.col("line_no"),
                    F.col("scored"), F.col("aic"), F.col("rmse"), F.col("rmse_pc"), F.col("smape"))
    g = lines.groupBy("series_key", "spec_key").agg(
        F.min(rank).alias("_k"), F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("n_lines"))
    return g.select("series_key", "spec_key", F.col("_k.line_no").alias("kept_line"), "first_line",
                    F.col("n_lines").cast("int").alias("n_lines"),
                    F.coalesce(F.col("_k.scored"), F.lit(False)).alias("scored"),
                    F.col("_k.aic").alias("aic"), F.col("_k.rmse").alias("rmse"),
                    F.col("_k.rmse_pc").alias("rmse_pc"), F.col("_k.smape").alias("smape"))


def top_models(current: DataFrame, k: int = 10) -> DataFrame:
    """The k lowest-RMSE scored specs per series; ties by spec key."""
    w = Window.partitionBy("series_key").orderBy(F.col("rmse").asc(), F.col("spec_key").asc())
    s = current.where(F.col("scored") & F.col("rmse").isNotNull())
    return (s.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("series_key", "rank", "spec_key", "rmse", "aic"))


def promote_best(norm: DataFrame) -> DataFrame:
    """Replay scored lines in order; the best changes only on a strictly lower RMSE.

    The final best is the earliest line holding the minimum RMSE, and
    ``changes`` counts lines that set a new strict running minimum.
    """
    s = norm.where(F.col("scored") & F.col("rmse").isNotNull())
    w = Window.partitionBy("series_key").orderBy("line_no")
    prev_min = F.min("rmse").over(w.rowsBetween(Window.unboundedPreceding, -1))
    s = s.withColumn("_set", prev_min.isNull() | (F.col("rmse") < prev_min))
    best = s.groupBy("series_key").agg(
        F.min(F.struct("rmse", "line_no", "spec_key")).alias("_b"), F.count_if("_set").alias("changes"))
    return best.select("series_key", F.col("_b.spec_key").alias("spec_key"), F.col("_b.rmse").alias("rmse"),
                       F.col("_b.line_no").alias("line_no"), F.col("changes").cast("int").alias("changes"))


def spec_key_text(p: int, d: int, q: int, trend: str, intercept: bool, date_features: bool,
                  fourier_terms, boxcox: bool, log: bool) -> str:
    """The same canonical key as ``spec_key``, for specs given as parameters."""
    def b(x):
        return "true" if x else "false"
    terms = ";".join(f"{int(m)}:{int(k)}" for m, k in fourier_terms)
    return "|".join([f"{p},{d},{q}", trend, b(intercept), b(date_features), terms, b(boxcox), b(log)])


def spec_grid_rows(p=(0, 1), d=(0, 1), q=(0, 1), max_order: int | None = 1, intercept="auto",
                   trends=("c", "t", "ct"), date_features=(False,), fourier=((),), boxcox=(False,),
                   log=(False,)) -> list[dict]:
    """Enumerate specs from small parameter ranges.

    ``max_order`` bounds p + q; without an intercept the trend is 'n', with
    one it is each of ``trends``; ``intercept='auto'`` tries both.
    """
    inter = (False, True) if intercept == "auto" else (bool(intercept),)
    rows = []
    for pp, dd, qq, ic, df_, fo, bc, lg in itertools.product(p, d, q, inter, date_features, fourier, boxcox, log):
        if max_order is not None and pp + qq > max_order:
            continue
        for tr in (("n",) if not ic else tuple(t for t in trends if t != "n")):
            terms = [(int(m), int(k)) for m, k in fo]
            rows.append(dict(p=pp, d=dd, q=qq, trend=tr, intercept=ic, date_features=df_, fourier_terms=terms,
                             boxcox=bc, log=lg,
                             spec_key=spec_key_text(pp, dd, qq, tr, ic, df_, terms, bc, lg)))
    return rows


SPEC_SCHEMA = ("p int, d int, q int, trend string, intercept boolean, date_features boolean, "
               "fourier_terms array<struct<m:int,k:int>>, boxcox boolean, log boolean, spec_key string")


def spec_table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Spec rows as a small table (its size is set by the parameters, not the data)."""
    cols = [c.split()[0] for c in SPEC_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], SPEC_SCHEMA)


def classify_pending(series_keys: DataFrame, grid_rows: list[dict], current: DataFrame) -> DataFrame:
    """Status of every (series, candidate spec) against the current ledger."""
    cands = series_keys.select("series_key").distinct().withColumn(
        "spec_key", F.explode(F.array(*[F.lit(r["spec_key"]) for r in grid_rows])))
    cur = current.select("series_key", "spec_key", F.col("scored").alias("_scored"))
    out = cands.join(cur, ["series_key", "spec_key"], "left")
    status = (F.when(F.col("_scored"), F.lit("scored")).when(F.col("_scored").isNotNull(), F.lit("registered"))
              .otherwise(F.lit("new")))
    return out.select("series_key", "spec_key", status.alias("status")).withColumn(
        "pending", F.col("status") != "scored")


def spec_label(norm: DataFrame) -> DataFrame:
    """Readable labels and the symbol and field encoded in ledger names."""
    label = F.concat(F.format_string("ARIMA(%d,%d,%d)", "p", "d", "q"), F.lit(" trend="), F.col("trend"),
                     F.when(F.col("date_features"), F.lit(" +date")).otherwise(F.lit("")),
                     F.when(F.col("fourier"), F.lit(" +fourier")).otherwise(F.lit("")),
                     F.when(F.col("boxcox"), F.lit(" +boxcox")).otherwise(F.lit("")),
                     F.when(F.col("log"), F.lit(" +log")).otherwise(F.lit("")))
    return norm.select("series_key", "line_no",
                       F.substring_index("series_key", "_", 1).alias("symbol"),
                       F.initcap(F.regexp_extract("series_key", "'([^']*)'", 1)).alias("field"),
                       label.alias("label"))
