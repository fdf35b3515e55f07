"""Next-session direction from futures bars: datasets, splits, models and metrics per underlying."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticklake.operators import classify as clf
from ticklake.plans.common import clean_daily, equity_calendar, table
from ticklake.session import store_for_session, work_dir
from ticklake.sources.daily import FUTURES_VALUE_COLS, futures_with_next_session
from ticklake.sources.writers import store_by

GROUP = ["underlying"]
FEATURES = FUTURES_VALUE_COLS
SCALED = [f"s_{f}" for f in FEATURES]
SEED = 729
FOLDS = 5
TUNE_GRID = [(p, cw, c) for p in ("l1", "l2") for cw in ("none", "balanced") for c in (0.01, 0.1, 1.0, 10.0)]


def direction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Futures sessions with a next-session underlying close; label 1 when that close is up or flat.

    The label compares the next session's close with the underlying's close
    on the futures session; it is never among the features.
    """
    clean = clean_daily(spark, data_dir)
    f = futures_with_next_session(table(spark, data_dir, "futures_daily"), clean, equity_calendar(spark, data_dir))
    spot = clean.select(F.col("symbol").alias("underlying"), "trade_date", F.col("close").alias("_spot"))
    rows = f.where(F.col("close").isNotNull()).join(spot, ["underlying", "trade_date"], "left")
    label = F.when(F.col("close") >= F.col("_spot"), 1).otherwise(0).cast("int")
    return rows.select("underlying", "trade_date", *FEATURES, label.alias("label"),
                       (F.col("close") / F.col("_spot") - 1).alias("next_return"))


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = direction_rows(spark, data_dir)
    return rows.withColumn("part", clf.hash_part([F.col("underlying"), F.date_format("trade_date", "yyyy-MM-dd")],
                                                 SEED, 80))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).select("underlying", "trade_date", "part")


def scaled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.robust_scale(split_rows(spark, data_dir), GROUP, FEATURES)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scaled_rows(spark, data_dir)
    long = s.select("underlying", "trade_date", F.explode(F.array(
        *[F.struct(F.lit(f).alias("feature"), F.col(f"s_{f}").alias("scaled")) for f in FEATURES])).alias("_f"))
    return long.select("underlying", "trade_date", "_f.feature", "_f.scaled")


def stored_scaled_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The scaled rows written once to a fresh work folder and read back.

    Fits, scoring and metrics branch off these rows several times; reading
    the stored table keeps the cleaning, pairing and scaling to one run.
    """
    path = f"{work_dir(spark, name)}/scaled"
    scaled_rows(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stored_scaled_rows(spark, data_dir, "direction-predictions")
    models = clf.fit_models(s.where(F.col("part") == "train"), GROUP, SCALED)
    # Reports read the predictions more than once, which must not fit the models again.
    return store_for_session(clf.score(s.where(F.col("part") == "test"), models, GROUP, SCALED), "direction-predictions")


def direction_classifier(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per underlying: training and test sizes, test accuracy, F1 of class 1 and AUC.

    The fitted models and the test predictions are stored in a fresh folder
    under the session's shared checkpoint root (or ``root``), and the metrics
    are computed from the stored predictions.
    """
    root = root or work_dir(spark, "direction-classifier")
    return train_and_store(spark, data_dir, f"{root}/models", f"{root}/predictions", f"{root}/scaled")


def _summary(pred: DataFrame, models: DataFrame) -> DataFrame:
    tp = F.sum(((F.col("label") == 1) & (F.col("prediction") == 1)).cast("int"))
    fp = F.sum(((F.col("label") == 0) & (F.col("prediction") == 1)).cast("int"))
    fn = F.sum(((F.col("label") == 1) & (F.col("prediction") == 0)).cast("int"))
    m = pred.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_test"),
                                 F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
                                 tp.alias("_tp"), fp.alias("_fp"), fn.alias("_fn"))
    f1 = F.coalesce(F.try_divide(2 * F.col("_tp"), 2 * F.col("_tp") + F.col("_fp") + F.col("_fn")), F.lit(0.0))
    a = clf.roc(pred, GROUP).groupBy(*GROUP).agg(F.first("auc").alias("auc"))
    return (m.join(models.select(*GROUP, "n_train"), GROUP).join(a, GROUP, "left")
            .select(*GROUP, F.col("n_train").cast("bigint"), F.col("n_test").cast("bigint"), "accuracy",
                    f1.cast("double").alias("f1"), "auc"))


def train_and_store(spark: SparkSession, data_dir: str, model_path: str, predictions_path: str,
                    scaled_path: str | None = None) -> DataFrame:
    """Fit, save one model row per underlying, write the test predictions, return the metrics.

    With ``scaled_path`` the scaled rows are written first and both the fit
    and the scoring read them, so the cleaning and scaling run once.
    """
    s = scaled_rows(spark, data_dir)
    if scaled_path:
        s.write.mode("overwrite").parquet(scaled_path)
        s = spark.read.parquet(scaled_path)
    clf.fit_models(s.where(F.col("part") == "train"), GROUP, SCALED) \
        .write.mode("overwrite").parquet(model_path)
    models = spark.read.parquet(model_path)
    found = clf.score(s.where(F.col("part") == "test"), models, GROUP, SCALED)
    found = store_by(found.select("underlying", "trade_date", "label", "prob", "prediction"), predictions_path, GROUP)
    return _summary(found, models)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.confusion(test_predictions(spark, data_dir), GROUP)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.report(clf.confusion(test_predictions(spark, data_dir), GROUP), GROUP)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.roc(test_predictions(spark, data_dir), GROUP).select("underlying", "threshold", "tpr", "fpr", "auc")


def _stratified_folds(df: DataFrame) -> DataFrame:
    """Fold 0..4 per row, stratified by label within each underlying, in hash order."""
    h = F.md5(F.concat_ws("|", F.lit(str(SEED)), "underlying", F.date_format("trade_date", "yyyy-MM-dd")))
    w = Window.partitionBy("underlying", "label").orderBy(h)
    return df.withColumn("fold", ((F.row_number().over(w) - 1) % FOLDS).cast("int"))


SETTING = ["penalty", "class_weight", "c"]


def fold_accuracy(train: DataFrame, models: DataFrame, features: list[str] = SCALED) -> DataFrame:
    """Accuracy of every model on the fold that it did not see."""
    seen = clf.score(train, models.withColumnRenamed("held_out", "fold"), [*GROUP, "fold"], features)
    tested = seen.groupBy(*GROUP, "fold", *SETTING).agg(
        F.count("*").alias("n_test"), F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
    sizes = models.select(*GROUP, F.col("held_out").alias("fold"), *SETTING, "n_train")
    return tested.join(sizes, [*GROUP, "fold", *SETTING])


def _stored_folds(scaled: DataFrame) -> DataFrame:
    return store_for_session(_stratified_folds(scaled.where(F.col("part") == "train")), "direction-folds")


def cross_val_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the default L2 model on each of five stratified folds of the training rows."""
    train = _stored_folds(scaled_rows(spark, data_dir))
    models = clf.fit_models(train, GROUP, SCALED, fold="fold", folds=FOLDS)
    return fold_accuracy(train, models).select("underlying", "fold", "n_train", "n_test", "accuracy")


def tune_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold search over penalty, class weight and C; the best setting's model of all training rows is then tested.

    Equal accuracies go to the setting that comes first in ``TUNE_GRID``.
    """
    s = stored_scaled_rows(spark, data_dir, "tune-direction")
    train = _stored_folds(s)
    models = clf.fit_models(train, GROUP, SCALED, settings=TUNE_GRID, fold="fold", folds=FOLDS)
    return tuned(s.where(F.col("part") == "test"), train, models)


def tuned(test: DataFrame, train: DataFrame, models: DataFrame, features: list[str] = SCALED) -> DataFrame:
    """The setting with the best mean accuracy over the folds, and how its model of all rows does on ``test``."""
    mean = fold_accuracy(train, models, features).groupBy(*GROUP, *SETTING).agg(F.avg("accuracy").alias("cv_accuracy"))
    place = F.array_position(F.array(*[F.lit(f"{p}|{w}|{float(c)}") for p, w, c in TUNE_GRID]), F.concat_ws("|", *SETTING))
    # Means of the same accuracies may differ in their last digits, which must not decide between settings.
    rank = F.struct(F.round("cv_accuracy", 12), -place)
    best = mean.groupBy(*GROUP).agg(F.max_by(F.struct(*SETTING, "cv_accuracy"), rank).alias("_b")).select(*GROUP, "_b.*")
    chosen = models.where(F.col("held_out") == clf.ALL_ROWS).join(best, [*GROUP, *SETTING])
    found = clf.score(test, chosen, GROUP, features).groupBy(*GROUP).agg(
        F.count("*").alias("n_test"), F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("test_accuracy"))
    return (chosen.join(found, GROUP, "left")
            .select("underlying", "penalty", "class_weight", F.col("c").alias("C"), "cv_accuracy", "test_accuracy",
                    "n_train", F.coalesce("n_test", F.lit(0)).alias("n_test")))


MULTI_CLASSES = 3


def multiclass_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest and one-vs-one AUC (macro and weighted) of a three-class direction model.

    Classes are the training terciles of the next-session return per
    underlying (down, flat, up).  One logistic model per class tells it from the
    rest, and the three probabilities of a test row are scaled to add up to 1.
    """
    s = stored_scaled_rows(spark, data_dir, "multiclass").where(F.col("next_return").isNotNull())
    cuts = s.where(F.col("part") == "train").groupBy("underlying").agg(
        F.percentile("next_return", [1 / 3, 2 / 3]).alias("_cut"))
    s = s.join(cuts, "underlying").withColumn(
        "cls", F.when(F.col("next_return") < F.col("_cut")[0], 0)
        .when(F.col("next_return") < F.col("_cut")[1], 1).otherwise(2).cast("int"))
    s = store_for_session(s, "multiclass")

    each_class = F.explode(F.array(*[F.lit(c) for c in range(MULTI_CLASSES)]))
    against_rest = (s.where(F.col("part") == "train").select("*", each_class.alias("target"))
                    .withColumn("is_target", (F.col("cls") == F.col("target")).cast("int")))
    models = clf.fit_models(against_rest, ["underlying", "target"], SCALED, label="is_target")
    in_order = F.sort_array(F.collect_list(F.struct("target", "coef")))
    models = models.groupBy("underlying").agg(F.flatten(F.transform(in_order, lambda m: m["coef"])).alias("w"))
    t = s.where(F.col("part") == "test").join(models, "underlying")
    k = len(SCALED) + 1
    zs = []
    for c in range(MULTI_CLASSES):
        z = F.col("w")[c * k]
        for i, f in enumerate(SCALED, start=1):
            z = z + F.col("w")[c * k + i] * F.coalesce(F.col(f), F.lit(0.0))
        zs.append(z)
    t = t.withColumns({f"_z{c}": zs[c] for c in range(MULTI_CLASSES)})
    t = t.withColumns({f"_e{c}": 1 / (1 + F.exp(-F.col(f"_z{c}"))) for c in range(MULTI_CLASSES)})
    tot = sum((F.col(f"_e{c}") for c in range(1, MULTI_CLASSES)), F.col("_e0"))
    t = t.withColumns({f"p{c}": F.col(f"_e{c}") / tot for c in range(MULTI_CLASSES)})
    # One pass: each test row enters every one-vs-rest task and the ordered
    # one-vs-one tasks of its class, as (scheme, task, positive, score).
    tasks = []
    for c in range(MULTI_CLASSES):
        tasks.append(F.struct(F.lit("ovr").alias("scheme"), F.lit(str(c)).alias("task"),
                              (F.col("cls") == c).alias("pos"), F.col(f"p{c}").alias("score")))
    for i in range(MULTI_CLASSES):
        for j in range(MULTI_CLASSES):
            if i != j:
                tasks.append(F.when(F.col("cls").isin(i, j), F.struct(
                    F.lit("ovo").alias("scheme"), F.lit(f"{min(i, j)}-{max(i, j)}|{i}").alias("task"),
                    (F.col("cls") == i).alias("pos"), F.col(f"p{i}").alias("score"))))
    long = (t.select("underlying", F.explode(F.filter(F.array(*tasks), lambda x: x.isNotNull())).alias("_t"))
            .select("underlying", "_t.*"))
    a = clf.auc(long, ["underlying", "scheme", "task"], F.col("pos"), "score")
    allp = a.select("underlying", "scheme", F.substring_index("task", "|", 1).alias("task"), "auc",
                    F.when(F.col("scheme") == "ovr", F.col("n_pos"))
                    .otherwise(F.col("n_pos") + F.col("n_neg")).alias("weight"))
    per_task = allp.groupBy("underlying", "scheme", "task").agg(F.avg("auc").alias("auc"),
                                                                 F.first("weight").alias("weight"))
    g = per_task.groupBy("underlying", "scheme").agg(
        F.avg("auc").alias("macro"),
        F.try_divide(F.sum(F.col("auc") * F.col("weight")), F.sum("weight")).alias("weighted"))
    return g.unpivot(["underlying", "scheme"], ["macro", "weighted"], "average", "auc")
