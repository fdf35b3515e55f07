"""Fit and apply ARIMA models over a panel of series and model specs, by Spark aggregates.

A spec's model is linear in its coefficients: the differenced value is
explained by its own lags, by lagged errors and by trend, calendar and outside
regressors.  So a fit is one sum of cross-products per series and spec, and a
fit on all earlier rows is a running sum.  Lagged errors are those of a long
autoregression, itself refitted at every row on what came before (Hannan and
Rissanen, "Recursive estimation of mixed autoregressive-moving average order",
1982), so that no row is explained by later ones.

Rows have ``series_id, ts, y, role`` and optionally ``x``, an array of
regressors; ``role`` is ``train``, ``test`` or ``future``.  Values must not be
missing except in future rows.  Outside regressors are differenced like the
series; calendar terms are not.

Specs that transform and difference a series alike share its *form*: lags and
errors are laid out once per form, and each spec picks its regressors there.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from ticklake.functions.linear import fits_of_specs, forecast_path, least_squares, running_fits, sums_of_specs
from ticklake.operators.features import boxcox_lambda, boxcox_value, inverse_boxcox
from ticklake.session import ship_package, store_for_session

KEYS = ["series_id", "spec_key"]
#: A series under one transform and order of differences.
FORM = ["series_id", "d", "boxcox", "log"]
#: Two-sided 95% normal quantile.
Z95 = 1.959963984540054
#: Highest order of own lags; lags of the long autoregression that gives the errors.
MOST_LAGS, ERROR_LAGS = 10, 6
#: Rows that a task sorts at once, series being kept whole: they are many times larger in memory than when shuffled.
ROWS_A_TASK = 50_000


def _by_time():
    return Window.partitionBy(*FORM).orderBy("ts")


def _no_numbers() -> Column:
    return F.array().cast("array<double>")


def with_roles(series: DataFrame, keys: list[str], ts: str, train_fraction: float | None) -> DataFrame:
    """Role per row: the first floor(n * fraction) rows train, the rest test; all train without a fraction."""
    if train_fraction is None:
        return series.withColumn("role", F.lit("train"))
    w = Window.partitionBy(*keys).orderBy(ts)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    cut = F.floor(n * F.lit(float(train_fraction)))
    return series.withColumn("role", F.when(F.row_number().over(w) <= cut, "train").otherwise("test"))


def attach_specs(rows: DataFrame, spec_keys: list[str]) -> DataFrame:
    """Rows with the specs that a ``Panel`` fits to their series, a fixed, parameter-sized list."""
    return rows.withColumn("spec_keys", F.array(*[F.lit(k) for k in spec_keys]))


@dataclass(frozen=True)
class SpecColumns:
    """The parts of a canonical spec key ``'p,d,q|trend|intercept|date|m:k;m:k|boxcox|log'`` as columns."""

    column: str = "spec_key"

    def _part(self, at: int) -> Column:
        return F.split(self.column, r"\|")[at]

    def _order(self, at: int) -> Column:
        return F.split(self._part(0), ",")[at].cast("int")

    p = property(lambda self: self._order(0))
    d = property(lambda self: self._order(1))
    q = property(lambda self: self._order(2))
    constant = property(lambda self: self._part(1).isin("c", "ct"))
    drift = property(lambda self: self._part(1).isin("t", "ct"))
    dates = property(lambda self: self._part(3) == "true")
    boxcox = property(lambda self: self._part(5) == "true")
    log = property(lambda self: self._part(6) == "true")

    def _waves(self, each) -> Column:
        """``each(period, harmonic)``, an array, for every harmonic of every period, in one array."""
        periods = F.filter(F.split(self._part(4), ";"), lambda term: term != "")
        return F.flatten(F.transform(periods, lambda term: F.flatten(F.transform(
            F.sequence(F.lit(1), F.split(term, ":")[1].cast("int")), lambda j: each(F.split(term, ":")[0], j)))))

    @property
    def waves(self) -> Column:
        """Period and harmonic of every sine and cosine."""
        return self._waves(lambda period, j: F.array(F.struct(period.cast("double").alias("period"), j.alias("harmonic"))))

    def terms(self, outside: Column) -> Column:
        """Names of the regressors, ``outside`` of which come from the caller."""
        def numbered(name: str, n: Column) -> Column:
            return F.when(n > 0, F.transform(F.sequence(F.lit(1), n), lambda k: F.concat(F.lit(name), k.cast("string"))))

        dates = F.array(*[F.lit(f"dow_{k}") for k in range(7)], F.lit("day_of_month"))
        pair = lambda period, j: F.array(*[F.concat_ws("_", F.lit(wave), period, j) for wave in ("sin", "cos")])
        parts = [numbered("ar.L", self.p), numbered("ma.L", self.q), F.when(self.constant, F.array(F.lit("intercept"))),
                 F.when(self.drift, F.array(F.lit("drift"))), F.when(self.dates, dates), self._waves(pair), numbered("x", outside)]
        return F.concat(*[F.coalesce(part, F.array().cast("array<string>")) for part in parts])


SPEC = SpecColumns()


def dot(a: Column, b: Column) -> Column:
    """Inner product of two arrays; null if one is longer."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def products(values: Column, width: int, window=None) -> Column:
    """Sums of products of an array's elements, as ``least_squares`` takes them."""
    sums = [F.sum(F.get(values, F.lit(i)) * F.get(values, F.lit(j))) for i in range(width) for j in range(i, width)]
    return F.array(*[F.coalesce(s.over(window) if window else s, F.lit(0.0)) for s in sums])


def _differenced(value, d: Column, earlier) -> Column:
    """A value less what its ``d``-th difference takes from the two before it."""
    return F.when(d == 0, value).when(d == 1, value - earlier(1)).when(d == 2, value - 2 * earlier(1) + earlier(2))


def _newest_first(column: str, most: int) -> Column:
    return F.reverse(F.collect_list(column).over(_by_time().rowsBetween(-most, -1)))


def _with_errors(rows: DataFrame) -> DataFrame:
    """Add ``error`` and ``past_errors``, newest first.

    The windows before have brought each form of a series together in one partition.
    """
    whole = F.col("w").isNotNull() & (F.size("past") >= ERROR_LAGS)
    given = rows.withColumns({"target": F.col("w"), "used": whole, "wanted": whole,
                              "regressors": F.concat(F.array(F.lit(1.0)), F.slice("past", 1, ERROR_LAGS))})
    schema = StructType([*rows.schema, *StructType.fromDDL("error double, past_errors array<double>")])
    return given.sortWithinPartitions(*FORM, "ts").mapInArrow(
        lambda batches: running_fits(batches, more_than=ERROR_LAGS + 2, lags=MOST_LAGS), schema)


def _laid_out(rows: DataFrame, lags: int) -> DataFrame:
    """Transformed and differenced values of each form of a series, with up to ``lags`` earlier ones."""
    z = (F.when(F.col("boxcox"), F.when(F.col("y") > 0, boxcox_value(F.col("y"), F.col("lambda"))))
         .when(F.col("log"), F.when(F.col("y") > 0, F.log("y"))).otherwise(F.col("y")))
    last = (F.col("role") == "train") & (F.coalesce(F.lead("role").over(_by_time()), F.lit("")) != "train")
    rows = rows.withColumns({"z": z, "t": F.row_number().over(_by_time()), "last": last})
    d, before = F.col("d"), lambda k: F.lag("z", k).over(_by_time())
    rows = rows.withColumns({"w": _differenced(F.col("z"), d, before),
                             "base": F.when(d == 0, F.lit(0.0)).when(d == 1, before(1)).otherwise(2 * before(1) - before(2)),
                             "step_back": F.col("z") - before(1)})
    return _with_moved(rows).withColumn("past", _newest_first("w", lags)).drop("lambda")


def _with_moved(rows: DataFrame) -> DataFrame:
    """Outside regressors ``x`` differenced like the series as ``moved``, and their number ``outside``."""
    if "x" not in rows.columns:
        return rows.withColumns({"outside": F.lit(0), "moved": _no_numbers()})
    d, less = F.col("d"), lambda x: F.zip_with(x, F.lag(x, 1).over(_by_time()), lambda a, b: a - b)
    rows = rows.withColumns({"outside": F.size("x"), "moved": F.when(d == 0, F.col("x")).otherwise(less("x"))})
    return rows.withColumn("moved", F.coalesce(F.when(d == 2, less("moved")).otherwise(F.col("moved")), _no_numbers())).drop("x")


def _fixed() -> Column:
    """Constant, drift, calendar terms and waves that any spec of a row's form uses, in the order of ``fixed_terms``."""
    def pair(wave: Column) -> Column:
        turn = 2 * math.pi * wave["harmonic"] * F.col("t") / wave["period"]
        return F.array(F.sin(turn), F.cos(turn))

    dates = F.array(*[(F.weekday("ts") == k).cast("double") for k in range(7)], F.dayofmonth("ts").cast("double"))
    return F.concat(F.array(F.lit(1.0), F.col("t").cast("double")), F.when(F.col("dated"), dates).otherwise(_no_numbers()),
                    F.flatten(F.transform("all_waves", pair)))


def _places() -> Column:
    """Where a spec's own terms are in ``_fixed``, from 0."""
    first = F.when(F.col("dated"), F.lit(10)).otherwise(F.lit(2))
    at = lambda wave: first + 2 * (F.array_position("all_waves", wave).cast("int") - 1)
    none = F.array().cast("array<int>")
    return F.concat(*[F.when(on, F.array(*[F.lit(k) for k in places])).otherwise(none) for on, places in (
        (SPEC.constant, [0]), (SPEC.drift, [1]), (SPEC.dates, range(2, 10)))],
        F.flatten(F.transform("waves", lambda wave: F.array(at(wave), at(wave) + 1))))


def _own_terms() -> Column:
    return F.transform("places", lambda place: F.get("fixed", place))


class Panel:
    """Series and specs laid out for regression; every result starts from rows stored once.

    The specs are those attached to the rows, or the pairs ``series_id, spec_key``
    of ``specs``.  A pair of series and spec that cannot be fitted keeps one row
    in each result, with status ``failed`` and the reason.
    """

    def __init__(self, rows: DataFrame, specs: DataFrame | None = None):
        ship_package(rows.sparkSession)
        attached = ["spec_keys"] if specs is None else []
        outside = ["x"] if "x" in rows.columns else []
        rows = store_for_session(rows.select("series_id", "ts", F.col("y").cast("double").alias("y"), "role", *outside, *attached), "panel")
        counts = rows.groupBy("series_id", *attached).agg(F.count("*").alias("n"))
        pairs = counts.withColumn("spec_key", F.explode("spec_keys")) if specs is None else counts.join(specs, "series_id")
        pairs = pairs.select(*KEYS, "n", *[getattr(SPEC, c).alias(c) for c in ("p", "d", "q", "boxcox", "log", "dates", "waves")])
        pairs = store_for_session(pairs, "panel-pairs")
        # Tables with a few rows per series are small beside the series, which then move once.
        boxed = rows.where("role = 'train'").join(F.broadcast(pairs.where("boxcox").select("series_id").distinct()), "series_id", "left_semi")
        positive = boxed.groupBy("series_id").agg(F.min("y").alias("least")).where("least > 0").select("series_id")
        lambdas = boxcox_lambda(boxed.join(F.broadcast(positive), "series_id", "left_semi"), ["series_id"], "y")
        forms = pairs.groupBy(*FORM).agg(
            F.max("n").alias("n"), F.max("p").alias("lags"), (F.max("q") > 0).alias("erring"), F.max("dates").alias("dated"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("waves")))).alias("all_waves"))
        forms = store_for_session(forms.join(lambdas.withColumn("boxcox", F.lit(True)), ["series_id", "boxcox"], "left"), "panel-forms")
        total, lags = forms.agg(F.sum("n"), F.max("lags")).first()
        self.tasks, lags = 1 + (total or 0) // ROWS_A_TASK, min(max(lags or 0, 1), MOST_LAGS)
        self.specs = store_for_session(pairs.drop("n").join(forms, FORM).select(
            *KEYS, "p", "q", "d", "boxcox", "log", _places().alias("places"), F.col("lambda").alias("boxcox_lambda")), "panel-specs")
        rows = rows.drop(*attached).repartition(self.tasks, "series_id")
        of = lambda erring: rows.join(F.broadcast(forms.where(F.col("erring") == erring).drop("n", "lags", "erring")), "series_id")
        plain = _laid_out(of(False), lags).withColumns({"error": F.lit(None).cast("double"), "past_errors": _no_numbers()})
        self.rows = store_for_session(plain.unionByName(_with_errors(_laid_out(of(True), max(lags, ERROR_LAGS)))), "panel-design")

    def _in_order(self, rows: DataFrame, *columns: Column | str) -> DataFrame:
        """Rows of each form in order of time, the first of which tells the form's specs and fixed terms."""
        listed = self.specs.groupBy(*FORM).agg(F.collect_list(F.struct("spec_key", "p", "q", "places")).alias("specs"))
        ready = F.col("w").isNotNull() & (F.size("moved") == F.col("outside"))
        # As text: rows with a null array take ever longer to hand over, the more of them follow each other in a batch.
        form = F.when(F.col("t") == 1, F.to_json(F.struct("specs", "dated", "all_waves"))).otherwise("")
        return (rows.join(F.broadcast(listed), FORM).withColumn("form", form)
                .repartition(self.tasks, *FORM).sortWithinPartitions(*FORM, "t")
                .select("series_id", "ts", "t", "form", F.col("w").alias("target"), "past", "past_errors", "moved",
                        ready.alias("ready"), *columns))

    @cached_property
    def models(self) -> DataFrame:
        """One row per series and spec, fitted on its training rows."""
        train = self.rows.where("role = 'train'")
        counts = train.groupBy(*FORM).agg(F.max("outside").alias("outside"), F.avg("y").alias("train_mean"),
                                          F.count("*").alias("n"), F.count("z").alias("valid"))
        # Only the last rows carry arrays into an aggregate, which would otherwise sort all rows.
        state = train.where("last").groupBy(*FORM).agg(
            F.max_by(F.struct(F.concat(F.array("w"), "past").alias("recent"), F.array("z", "step_back").alias("levels"),
                              F.concat(F.array(F.coalesce("error", F.lit(0.0))), "past_errors").alias("errors")), "ts").alias("state"))
        sums = self._in_order(train).mapInArrow(
            lambda batches: sums_of_specs(batches, MOST_LAGS), "series_id string, spec_key string, products array<double>, n_obs int")
        found = self.specs.join(counts, FORM).join(state, FORM).join(sums, KEYS)
        fit = found.withColumn("fit", least_squares("products"))
        n, k = F.col("n_obs"), F.col("fit.rank")
        reason = (F.when((SPEC.p > MOST_LAGS) | (SPEC.q > MOST_LAGS) | (SPEC.d > 2), "order above the supported one")
                  .when(F.col("valid") < F.col("n"), "a log or Box-Cox transform needs positive values")
                  .when(n <= k + 1, F.concat(F.lit("too few rows: "), n.cast("string"))))
        size = F.size("terms")
        loglik = -n / 2 * (F.log(2 * math.pi * F.col("fit.sse") / n) + 1)
        fit = fit.withColumns({"error": F.coalesce(reason, F.lit("")), "terms": SPEC.terms(F.col("outside"))})
        ok = F.col("error") == ""
        fit = fit.withColumns({"status": F.when(ok, "ok").otherwise("failed"), "loglik": F.when(ok, loglik),
                               "coef": F.when(ok, F.slice("fit.coef", F.lit(1), size)),
                               "sigma2": F.when(ok, F.col("fit.sse") / (n - k))})
        spread = F.transform(F.slice("fit.unit_variance", F.lit(1), size), lambda v: F.sqrt(v * F.col("sigma2")))
        return store_for_session(fit.withColumns({
            "coef_se": F.when(ok, spread), "aic": 2.0 * (k + 1) - 2 * F.col("loglik"),
            "bic": F.log(n) * (k + 1) - 2 * F.col("loglik")}).drop("products", "fit", "n", "valid"), "panel-models")

    def _predictions(self, rows: DataFrame) -> DataFrame:
        """Bring ``mean`` and ``se`` of transformed values back to the series' scale, and add what failed."""
        scale = lambda z: (F.when(F.col("boxcox"), inverse_boxcox(z, F.col("boxcox_lambda"))).when(F.col("log"), F.exp(z)).otherwise(z))
        known = rows.select(*KEYS, "ts", "role", F.col("step").cast("int").alias("step"), "y", scale(F.col("mean")).alias("yhat"), "se",
                            scale(F.col("mean") - Z95 * F.col("se")).alias("lower"), scale(F.col("mean") + Z95 * F.col("se")).alias("upper"),
                            "train_mean", "aic", "status", "error")
        failed = self.models.where("status <> 'ok'").select(*KEYS, "status", "error")
        return known.unionByName(failed, allowMissingColumns=True)

    def _fitted(self, *columns: str) -> DataFrame:
        return F.broadcast(self.models.where("status = 'ok'").select(
            *KEYS, "boxcox", "log", "boxcox_lambda", "train_mean", "aic", "status", "error", *columns))

    def in_sample(self) -> DataFrame:
        """One-step fitted values of all known rows under the training coefficients; null where lags are missing."""
        rows = self.rows.where("role <> 'future'").drop("error").withColumn("fixed", _fixed())
        rows = rows.join(self._fitted("d", "p", "q", "places", "coef", "sigma2"), FORM)
        whole = ((F.size("past") >= F.col("p")) & (F.size("past_errors") >= F.col("q")) & F.col("w").isNotNull()
                 & (F.size("moved") == F.col("outside")))
        regressors = F.concat(F.slice("past", F.lit(1), F.col("p")), F.slice("past_errors", F.lit(1), F.col("q")), _own_terms(), "moved")
        mean = F.when(whole, F.col("base") + dot(regressors, F.col("coef")))
        return self._predictions(rows.withColumns({"mean": mean, "se": F.sqrt("sigma2"), "step": F.lit(0)}))

    def walk_forward(self) -> DataFrame:
        """One-step predictions of the test rows, each by coefficients fitted on all rows before it."""
        given = self._in_order(self.rows.where("role <> 'future'"), "role", "y", "base", (F.col("role") == "test").alias("wanted"))
        schema = ("series_id string, ts date, role string, y double, base double, spec_key string, "
                  "expected double, sse double, rank double, pairs double")
        rows = given.mapInArrow(lambda batches: fits_of_specs(batches, MOST_LAGS), schema).join(self._fitted(), KEYS)
        mean = F.col("base") + F.col("expected")
        freedom = F.col("pairs") - F.col("rank")
        return self._predictions(rows.withColumns({
            "mean": F.when(freedom > 0, mean), "se": F.when(freedom > 0, F.sqrt(F.col("sse") / freedom)), "step": F.lit(1)}))

    def ahead(self, role: str) -> DataFrame:
        """All ``test`` or ``future`` rows forecast at once from the end of the training rows.

        Feeding a model its own predictions gives the same path, also if it is
        refitted on them: they lie on the fitted plane and do not move it.
        """
        rows = self.rows.where(F.col("role") == role).select(*FORM, "ts", "role", "y", "moved", _fixed().alias("fixed"))
        rows = rows.join(F.broadcast(self.models.where("status = 'ok'").select(*KEYS, *FORM[1:], "p", "q", "places", "coef")), FORM)
        own = F.concat(_own_terms(), "moved")
        known = dot(own, F.slice("coef", F.col("p") + F.col("q") + 1, F.size(own)))
        paths = rows.select(*KEYS, F.struct("ts", "role", "y", known.alias("known")).alias("step")).repartition(self.tasks, *KEYS).groupBy(
            *KEYS).agg(F.array_sort(F.collect_list("step")).alias("steps")).join(self._fitted("d", "p", "q", "coef", "sigma2", "state"), KEYS)
        path = forecast_path(F.slice("coef", F.lit(1), F.col("p")), F.slice("coef", F.col("p") + 1, F.col("q")), F.col("state.recent"),
                             F.col("state.errors"), F.transform("steps", lambda s: s["known"]), F.col("state.levels"), F.col("d"))
        each = paths.withColumn("path", path).select("*", F.posexplode(F.arrays_zip("steps", "path.mean", "path.unit_se")).alias("at", "one"))
        return self._predictions(each.select(
            *KEYS, "boxcox", "log", "boxcox_lambda", "train_mean", "aic", "status", "error", "one.steps.*", (F.col("at") + 1).alias("step"),
            F.col("one.mean").alias("mean"), (F.col("one.unit_se") * F.sqrt("sigma2")).alias("se")))


def scores(pred: DataFrame) -> DataFrame:
    """RMSE, RMSE% of the training mean, SMAPE and MAE per (series, spec) over test rows.

    Pairs that could not be fitted keep one row, with their status and error.
    """
    tested = (F.col("role") == "test") & F.col("yhat").isNotNull() & F.col("y").isNotNull()
    e = F.when(tested, F.col("yhat") - F.col("y"))
    den = F.abs(F.col("yhat")) + F.abs(F.col("y"))
    sm = F.when(den == 0, F.lit(0.0)).otherwise(F.lit(200.0) * F.abs(e) / den)
    g = pred.groupBy(*KEYS).agg(F.count(e).alias("n_test"), F.sqrt(F.avg(e * e)).alias("rmse"),
                                F.avg(sm).alias("smape"), F.avg(F.abs(e)).alias("mae"),
                                F.first("train_mean").alias("_tm"), F.max("aic").alias("aic"),
                                F.max("status").alias("status"), F.max("error").alias("error"))
    return g.select(*KEYS, F.col("n_test").cast("bigint").alias("n_test"), "aic", "rmse",
                    F.try_divide(F.lit(100.0) * F.col("rmse"), F.col("_tm")).alias("rmse_pc"),
                    "smape", "mae", "status", "error")


def save_models(models: DataFrame, path: str, origin: str) -> None:
    """Store fitted model rows by origin (``auto``, ``grid``, ``adhoc``), replacing that origin's partition."""
    (models.withColumn("origin", F.lit(origin)).repartition("origin")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("origin").parquet(path))


def load_models(spark, path: str, origin: str | None = None, series_id: str | None = None) -> DataFrame:
    """Stored model rows; a load is a filter, pruned to the origin's partition."""
    df = spark.read.parquet(path)
    if origin is not None:
        df = df.where(F.col("origin") == origin)
    if series_id is not None:
        df = df.where(F.col("series_id") == series_id)
    return df
