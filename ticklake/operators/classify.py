"""Direction classification: datasets, splits, scaling, per-group fits and metrics.

Models are fitted from sums that Spark adds up over the rows, for all groups,
folds and settings in the same pass.  Coefficients come back as one row per
model; scoring, confusion counts, reports and ROC curves are Spark expressions
and aggregates over the rows, so no row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticklake.functions.logistic import next_step
from ticklake.session import ship_package, store_for_session


def hash_part(keys: list[Column], seed: int = 729, train_pct: int = 80) -> Column:
    """'train' when the first 8 hex digits of md5('seed|k1|k2...') mod 100 are below ``train_pct``."""
    text = F.concat_ws("|", F.lit(str(seed)), *keys)
    bucket = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % 100
    return F.when(bucket < train_pct, F.lit("train")).otherwise(F.lit("test"))


def robust_scale(df: DataFrame, keys: list[str], features: list[str], part_col: str = "part") -> DataFrame:
    """(x - median) / (q3 - q1) with exact quantiles of the training rows per group.

    Adds ``s_<feature>`` columns; null when the interquartile range is zero
    or x is null.
    """
    train = df.where(F.col(part_col) == "train")
    q = train.groupBy(*keys).agg(*[F.percentile(F.col(f), [0.25, 0.5, 0.75]).alias(f"_q_{f}") for f in features])
    out = df.join(q, keys, "left")
    for f in features:
        qq = F.col(f"_q_{f}")
        iqr = qq[2] - qq[0]
        out = out.withColumn(f"s_{f}", F.when(iqr != 0, (F.col(f) - qq[1]) / iqr))
    return out.drop(*[f"_q_{f}" for f in features])


#: Number in ``held_out`` of the models that learn from every row.
ALL_ROWS = -1


def _starts(rows: DataFrame, group: list[str], width: int, folds: int, settings: list[tuple[str, str, float]]) -> DataFrame:
    """One row per model with its class weights and zero coefficients, from counts of rows by group and fold."""
    held_out = F.array(*[F.lit(k) for k in (ALL_ROWS, *range(folds))])
    by_fold = rows.groupBy(*group, "_fold").agg(F.count("*").alias("_n"), F.sum("_y").alias("_ones"))
    counts = (by_fold.withColumn("held_out", F.explode(F.filter(held_out, lambda k: k != F.col("_fold"))))
              .groupBy(*group, "held_out").agg(F.sum("_n").alias("n_train"), F.sum("_ones").alias("_ones")))
    choices = F.array(*[F.struct(F.lit(penalty).alias("penalty"), F.lit(weight).alias("class_weight"), F.lit(float(c)).alias("c"))
                        for penalty, weight, c in settings])
    balanced = F.col("class_weight") == "balanced"
    share = F.least(F.greatest(F.col("_ones") / F.col("n_train"), F.lit(1e-12)), F.lit(1 - 1e-12))
    one_class = F.col("_ones").isin(0.0) | (F.col("_ones") == F.col("n_train"))
    flat = [F.lit(0.0)] * (width - 1)
    return (counts.withColumn("_s", F.explode(choices)).select("*", "_s.*").drop("_s")
            .withColumn("_w1", F.when(balanced & ~one_class, F.col("n_train") / (2 * F.col("_ones"))).otherwise(1.0))
            .withColumn("_w0", F.when(balanced & ~one_class, F.col("n_train") / (2 * (F.col("n_train") - F.col("_ones")))).otherwise(1.0))
            .withColumn("coef", F.array(F.when(one_class, F.log(share / (1 - share))).otherwise(0.0), *flat))
            .withColumn("objective", F.lit(float("inf"))).withColumn("trial", F.col("coef")).withColumn("done", one_class)
            .drop("_ones"))


def _sums_at_trial(rows: DataFrame, models: DataFrame, group: list[str], width: int) -> DataFrame:
    """Loss, gradient and curvature of each model at its trial coefficients, in one array."""
    x = [F.col(f"_x{i}") for i in range(width)]
    z = sum((F.col("trial")[i] * x[i] for i in range(1, width)), F.col("trial")[0])
    weight = F.when(F.col("_y") == 1, F.col("_w1")).otherwise(F.col("_w0"))
    met = (rows.join(models.select(*group, "held_out", "_model", "trial", "_w0", "_w1"), group).where("_fold != held_out")
           .select("_model", "_y", *x, z.alias("_z"), weight.alias("_w"))
           .withColumn("_p", 1 / (1 + F.exp(-F.col("_z")))))
    loss = F.greatest("_z", F.lit(0.0)) + F.log1p(F.exp(-F.abs("_z"))) - F.col("_y") * F.col("_z")
    slope, bend = F.col("_w") * (F.col("_p") - F.col("_y")), F.col("_w") * F.col("_p") * (1 - F.col("_p"))
    sums = [F.sum(F.col("_w") * loss), *[F.sum(slope * a) for a in x],
            *[F.sum(bend * x[i] * x[j]) for i in range(width) for j in range(i, width)]]
    return met.groupBy("_model").agg(F.array(*sums).alias("_sums"))


def fit_models(df: DataFrame, group: list[str], features: list[str], label: str = "label",
               settings: list[tuple[str, str, float]] = (("l2", "none", 1.0),), fold: str | None = None, folds: int = 0,
               max_steps: int = 40) -> DataFrame:
    """Penalised logistic models of every group, setting and held-out fold, all fitted at once.

    A setting is a penalty (``l2``: half the sum of squared slopes, ``l1``:
    the sum of their sizes), a class weight (``none`` or ``balanced``) and the
    strength ``c`` that multiplies the summed loss.  With ``folds``, column
    ``fold`` numbers each row's fold from 0; there is then a model without each
    fold, besides the one that learns from all rows (``held_out`` -1).

    Every step of Newton's method is one aggregate over ``df``: each row meets
    its group's unfinished models and only partial sums are shuffled.  The
    models of a step are stored, so Spark knows their size when it chooses
    how to join them.  Pass stored rows: they are read once per step.

    Missing features count as 0 (the training median of scaled ones) and rows
    without a label are left out.  A group with one class gets an intercept only.
    Returns ``group``, ``held_out``, ``penalty``, ``class_weight``, ``c``,
    ``n_train`` and ``coef`` with the intercept first.
    """
    ship_package(df.sparkSession)
    width = len(features) + 1
    known = [F.coalesce(F.nanvl(F.col(f).cast("double"), F.lit(0.0)), F.lit(0.0)).alias(f"_x{i}")
             for i, f in enumerate(features, start=1)]
    rows = df.where(F.col(label).isNotNull()).select(
        *group, F.col(label).cast("double").alias("_y"), (F.col(fold) if folds else F.lit(0)).alias("_fold"),
        F.lit(1.0).alias("_x0"), *known)
    name = F.concat_ws("|", "held_out", "penalty", "class_weight", "c")
    models = store_for_session(_starts(rows, group, width, folds, list(settings))
                               .withColumn("_model", F.struct(*group, name.alias("_name"))), "logistic-models")
    for _ in range(max_steps):
        moving = models.where("not done")
        if moving.isEmpty():
            break
        step = next_step("_sums", "trial", "coef", "objective", "penalty", "c")
        moved = (moving.join(_sums_at_trial(rows, moving, group, width), "_model").withColumn("_next", step)
                 .drop("_sums", "coef", "objective", "trial", "done").select("*", "_next.*").select(*models.columns))
        models = store_for_session(moved.unionByName(models.where("done")), "logistic-models")
    return models.select(*group, "held_out", "penalty", "class_weight", "c", "n_train", "coef")


def score(df: DataFrame, models: DataFrame, group: list[str], features: list[str],
          threshold: float = 0.5) -> DataFrame:
    """Probability of class 1 and the predicted class of each row, by every model of its ``group``."""
    j = df.join(models.drop("n_train"), group)
    z = F.col("coef")[0]
    for i, f in enumerate(features, start=1):
        z = z + F.col("coef")[i] * F.coalesce(F.col(f), F.lit(0.0))
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    return (j.withColumn("prob", prob)
            .withColumn("prediction", (F.col("prob") >= threshold).cast("int")).drop("coef"))


def confusion(pred: DataFrame, group: list[str], label: str = "label",
              prediction: str = "prediction", classes=(0, 1)) -> DataFrame:
    """Counts per actual and predicted class, zero cells included."""
    counts = pred.groupBy(*group, F.col(label).alias("actual"), F.col(prediction).alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("count"))
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                      for a in classes for p in classes])
    grid = pred.select(*group).distinct().withColumn("_c", F.explode(cells)) \
        .select(*group, "_c.actual", "_c.predicted")
    return (grid.join(counts, [*group, "actual", "predicted"], "left")
            .select(*group, F.col("actual").cast("int"), F.col("predicted").cast("int"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def report(cm: DataFrame, group: list[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and macro / weighted F1."""
    per = cm.groupBy(*group, F.col("actual").alias("class")).agg(
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count")).otherwise(0)).alias("_tp"),
        F.sum("count").alias("support"))
    predicted = cm.groupBy(*group, F.col("predicted").alias("class")).agg(F.sum("count").alias("_pred"))
    r = per.join(predicted, [*group, "class"])
    prec = F.coalesce(F.try_divide(F.col("_tp"), F.col("_pred")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("_tp"), F.col("support")), F.lit(0.0))
    r = r.withColumn("precision", prec.cast("double")).withColumn("recall", rec.cast("double"))
    r = r.withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                   F.col("precision") + F.col("recall")), F.lit(0.0)))
    w = Window.partitionBy(*group)
    total = F.sum("support").over(w)
    r = (r.withColumn("accuracy", F.try_divide(F.sum("_tp").over(w), total).cast("double"))
         .withColumn("macro_f1", F.avg("f1").over(w))
         .withColumn("weighted_f1", F.try_divide(F.sum(F.col("f1") * F.col("support")).over(w), total)))
    return r.select(*group, F.col("class").cast("int"), "precision", "recall", "f1",
                    F.col("support").cast("bigint"), "accuracy", "macro_f1", "weighted_f1")


def roc(pred: DataFrame, group: list[str], label: str = "label", score_col: str = "prob") -> DataFrame:
    """ROC points at every distinct score (predict 1 when score >= threshold), plus (inf, 0, 0).

    The area is the trapezoid sum over the points, repeated on each row.
    """
    g = pred.groupBy(*group, F.col(score_col).alias("threshold")).agg(
        F.sum(F.col(label).cast("int")).alias("_pos"), F.sum(1 - F.col(label).cast("int")).alias("_neg"))
    w = Window.partitionBy(*group).orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, 0)
    tot = Window.partitionBy(*group)
    g = (g.withColumn("_tp", F.sum("_pos").over(w)).withColumn("_fp", F.sum("_neg").over(w))
         .withColumn("_P", F.sum("_pos").over(tot)).withColumn("_N", F.sum("_neg").over(tot)))
    pts = g.select(*group, F.col("threshold").cast("double"),
                   F.try_divide(F.col("_tp"), F.col("_P")).cast("double").alias("tpr"),
                   F.try_divide(F.col("_fp"), F.col("_N")).cast("double").alias("fpr"))
    start = pred.select(*group).distinct().select(*group, F.lit(float("inf")).alias("threshold"),
                                                  F.lit(0.0).alias("tpr"), F.lit(0.0).alias("fpr"))
    pts = pts.unionByName(start)
    wo = Window.partitionBy(*group).orderBy(F.col("threshold").desc())
    area = ((F.col("fpr") - F.lag("fpr").over(wo)) * (F.col("tpr") + F.lag("tpr").over(wo)) / 2)
    pts = pts.withColumn("_a", area)
    return pts.withColumn("auc", F.sum("_a").over(Window.partitionBy(*group))).drop("_a")


def auc(pred: DataFrame, group: list[str], positive: Column, score_col: str) -> DataFrame:
    """Area under the ROC curve per group (ties count one half), by score counts."""
    g = pred.groupBy(*group, F.col(score_col).alias("_s")).agg(
        F.sum(positive.cast("int")).alias("_pos"), F.sum(1 - positive.cast("int")).alias("_neg"))
    w = Window.partitionBy(*group).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    g = g.withColumn("_below", F.coalesce(F.sum("_neg").over(w), F.lit(0)))
    s = g.groupBy(*group).agg(F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") * 0.5)).alias("_u"),
                              F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"))
    return s.select(*group, F.try_divide(F.col("_u"), F.col("n_pos") * F.col("n_neg")).alias("auc"),
                    "n_pos", "n_neg")
