"""Score-ledger jobs: typed specs, current ledger, rankings, promotion and pending specs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticklake.operators import selection as sel
from ticklake.plans.common import table
from ticklake.session import path_exists, work_dir


def normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return sel.normalize_ledger_lines(table(spark, data_dir, "score_ledgers"))


def normalize_score_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized(spark, data_dir)


def upsert_score_ledger(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store a new ledger snapshot under ``root`` (a fresh work folder if not given) and return the current ledger."""
    return write_ledger_snapshot(spark, normalized(spark, data_dir), None, f"{root or work_dir(spark, 'score-ledger')}/lines")


def write_ledger_snapshot(spark: SparkSession, new_lines: DataFrame, previous_lines_path: str | None,
                          out_path: str) -> DataFrame:
    """Merge normalized lines into the stored line set and write a new snapshot folder.

    The snapshot keeps the line set (one row per series and line) so that
    applying the same lines again leaves it unchanged; the current ledger is
    derived from it with ``current_ledger``.  A new folder is written, never
    the one being read.
    """
    lines = new_lines
    if previous_lines_path:
        lines = spark.read.parquet(previous_lines_path).unionByName(new_lines)
    lines = lines.dropDuplicates(["series_key", "line_no"])
    lines.write.mode("overwrite").partitionBy("series_key").parquet(out_path)
    return sel.current_ledger(spark.read.parquet(out_path))


def recorded_lines(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """The landed ledger lines with those that ``record_scores`` added under ``path``."""
    lines = normalized(spark, data_dir)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return lines
    return lines.unionByName(spark.read.schema(lines.schema).parquet(path))


def record_scores(scores: DataFrame, lines: DataFrame, path: str) -> None:
    """Append walk-forward scores to each ledger after its last line; Spark commits them together or not at all."""
    last = lines.groupBy("series_key").agg(F.max("line_no").alias("_last"))
    place = F.row_number().over(Window.partitionBy("series_key").orderBy("spec_key"))
    added = (scores.withColumnRenamed("series_id", "series_key").join(last, "series_key")
             .select("series_key", (F.col("_last") + place).cast("int").alias("line_no"), "spec_key", F.lit(True).alias("scored"),
                     "aic", "rmse", "rmse_pc", "smape"))
    lines.limit(0).unionByName(added, allowMissingColumns=True).select(lines.columns).write.mode("append").parquet(path)


def spec_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return sel.spec_label(normalized(spark, data_dir))


def top_models(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return sel.top_models(sel.current_ledger(normalized(spark, data_dir)), k)


def promote_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return sel.promote_best(normalized(spark, data_dir))


# Candidate grid: p + q <= 1, d in {0, 1}, intercept tried both ways, no extra features.
PENDING_GRID = dict(p=(0, 1), d=(0, 1), q=(0, 1), max_order=1, intercept="auto")


def pending_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate spec of the grid for every ledger, classed new, registered or scored."""
    norm = normalized(spark, data_dir)
    rows = sel.spec_grid_rows(**PENDING_GRID)
    return sel.classify_pending(norm.select("series_key"), rows, sel.current_ledger(norm))

